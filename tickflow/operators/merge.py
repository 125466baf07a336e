"""Merge landed log files into a log table with one row per log position.

A merge writes only rows whose (log_partition, log_offset) the table does
not hold yet, into its own batch folder, sorted by position so that file
statistics let readers skip by partition and offset.  Merging the same files again adds
nothing, and a retried merge replaces its own folder.  Rows are dealt out by log
partition and offset chunk, so no task grows with a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.positions import DEFAULT_CHUNK_SIZE, offset_chunk
from tickflow.schemas import LOG_ENVELOPE
from tickflow.sources import sinks

POSITION = ["log_partition", "log_offset"]


def merge_log(
    spark: SparkSession, table_dir: str, landed: DataFrame, merge_id: int, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> None:
    sinks.init_table(spark, table_dir, LOG_ENVELOPE)
    present = sinks.read_table(spark, table_dir, LOG_ENVELOPE).filter(f"{sinks.BATCH_COL} != {int(merge_id)}")
    fresh = landed.select(*LOG_ENVELOPE.fieldNames()).dropDuplicates(POSITION)
    fresh = fresh.join(present.select(*POSITION), POSITION, "left_anti")
    laid_out = fresh.repartition("log_partition", offset_chunk(F.col("log_offset"), chunk_size)).sortWithinPartitions(*POSITION)
    sinks.write_batch(laid_out, table_dir, merge_id)


def read_log_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_table(spark, table_dir, LOG_ENVELOPE).select(*LOG_ENVELOPE.fieldNames())
