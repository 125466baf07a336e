"""The previous row of an ordered sequence, without one task per sequence.

lag() over a window partitioned by a key puts a hot key into one task.
Here the sequence is cut into chunks of its order value: lag() runs inside
each chunk, and the first row of a chunk takes the last row of the nearest
earlier non-empty chunk from a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.positions import DEFAULT_CHUNK_SIZE, offset_chunk


def with_previous(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value_cols: list[str],
    out_col: str = "prev",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Add out_col, a struct of order_col and value_cols of the previous row (null for the first).

    order_col must be unique within a partition.
    """
    packed = F.struct(order_col, *value_cols)
    t = df.withColumn("_pchunk", offset_chunk(F.col(order_col), chunk_size))
    keys = [*partition_cols, "_pchunk"]
    within = t.withColumn("_lag", F.lag(packed).over(Window.partitionBy(*keys).orderBy(order_col)))
    last = within.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_last"))
    prev_last = last.select(
        *keys, F.lag("_last").over(Window.partitionBy(*partition_cols).orderBy("_pchunk")).alias("_prev_last")
    )
    return (
        within.join(prev_last, keys, "left")
        .withColumn(out_col, F.coalesce(F.col("_lag"), F.col("_prev_last")))
        .drop("_lag", "_prev_last", "_pchunk")
    )
