"""What a job remembers between micro-batches.

State is a small table that every batch writes anew into one of two folders, in turn: batch N reads what batch N-1 left
and never overwrites it, so a retried batch starts from the same state.

Positions that a job has read are remembered as one span per log partition.  Only records inside the span, which may be
landed copies, are compared with the stored positions, and only with those of the offsets at hand; so the cost of a batch
does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.positions import with_partition_state

SPAN_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
    ]
)

_SAVED = "saved_by"


def read_state(spark: SparkSession, state_dir: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The state that the batch before batch_id left (no rows before the first one)."""
    folder = f"{state_dir}/turn={(batch_id - 1) % 2}"
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    held = spark.read.schema(T.StructType([*schema.fields, T.StructField(_SAVED, T.LongType())])).parquet(folder)
    return held.where(F.col(_SAVED) == batch_id - 1).drop(_SAVED)


def write_state(state: DataFrame, state_dir: str, batch_id: int) -> None:
    state.withColumn(_SAVED, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{state_dir}/turn={batch_id % 2}")


def unseen(records: DataFrame, spans: DataFrame, positions: DataFrame, order_col: str = "log_offset") -> DataFrame:
    """The records whose (log_partition, order_col) no earlier batch has read.

    spans: SPAN_SCHEMA; positions: all stored positions, read only if some record lies inside its partition's span.
    """
    within = F.coalesce(F.col(order_col).between(F.col("first_offset"), F.col("last_offset")), F.lit(False))
    placed = with_partition_state(records, spans.select(*SPAN_SCHEMA.fieldNames())).withColumn("_within", within)
    low, high = placed.where("_within").agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return records
    near = positions.select("log_partition", order_col).where(F.col(order_col).between(low, high))
    again = placed.where("_within").join(near, ["log_partition", order_col], "left_anti")
    return placed.where("not _within").unionByName(again).select(*records.columns)


def grown_spans(spans: DataFrame, records: DataFrame, order_col: str = "log_offset") -> DataFrame:
    """spans widened to cover the records."""
    read = records.select("log_partition", F.col(order_col).alias("first_offset"), F.col(order_col).alias("last_offset"))
    both = spans.select(*SPAN_SCHEMA.fieldNames()).unionByName(read)
    return both.groupBy("log_partition").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
