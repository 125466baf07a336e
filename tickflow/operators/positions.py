"""Distinct log positions, laid out in offset chunks.

A landed log may hold exact copies of a record (same partition and offset).
Rows are hash-partitioned by (log_partition, offset chunk): copies meet in
one task and are dropped there, and later per-partition scans in offset
order (stream time, for one) reuse this layout without another shuffle.
A chunk spans `chunk_size` offsets, so no task grows with a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets per chunk.  About a million records per task at full density.
DEFAULT_CHUNK_SIZE = 1 << 20

CHUNK = "_chunk"


def offset_chunk(order: Column, chunk_size: int) -> Column:
    return F.floor(order / F.lit(chunk_size)).cast("bigint")


def with_partition_state(records: DataFrame, state: DataFrame, partition_col: str = "log_partition") -> DataFrame:
    """Add what state holds of each record's log partition (null where it holds nothing).

    state has one row per log partition, so it is broadcast.  A shuffle join on the log partition alone would bring a whole
    log partition into one task.
    """
    return records.join(F.broadcast(state), partition_col, "left")


def distinct_positions(
    log: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    partition_col: str = "log_partition",
    order_col: str = "log_offset",
) -> DataFrame:
    """One row per (partition, offset), with the helper column _chunk."""
    chunked = log.withColumn(CHUNK, offset_chunk(F.col(order_col), chunk_size))
    return chunked.repartition(partition_col, CHUNK).dropDuplicates([partition_col, CHUNK, order_col])
