"""Per-partition stream time and late ticks, with no grace period.

Stream time of a tick is the highest record time among keyed ticks of the
same log partition at or before its offset, whatever their key.  A tick is
late when its window has closed by then (window_end <= stream_time).  So
disorder inside an open window is fine, one symbol can close another's
window in a shared partition, and an idle partition closes nothing.

A running maximum over a whole log partition would run as one task per
partition.  Here it runs in two passes over offset chunks: the running
maximum inside each chunk, and the maximum of all earlier chunks of the
partition from a small per-chunk table, combined with greatest().
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timecols import window_end, window_start
from tickflow.operators.positions import CHUNK, DEFAULT_CHUNK_SIZE, offset_chunk, with_partition_state

WINDOW_SECONDS = 300


def chunked_running(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
    how: str = "max",
    chunk_col: str = CHUNK,
    inclusive: bool = True,
) -> DataFrame:
    """Running max or sum of value_col per partition_cols in order_cols order.

    inclusive=True covers rows up to and including the current one,
    inclusive=False only earlier rows.  Order keys must be unique within a
    partition, and chunk_col a non-decreasing function of them.  Each task
    holds one chunk; earlier chunks enter through a small per-chunk table.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    keys = [*partition_cols, chunk_col]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    within = df.withColumn("_run", agg(value_col).over(frame))
    # Aggregating the windowed rows (already clustered by chunk) lets both
    # branches share one exchange, so the input is computed once.
    per_chunk = within.groupBy(*keys).agg(agg(value_col).alias("_chunk_agg"))
    earlier = Window.partitionBy(*partition_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    prev = per_chunk.select(*keys, agg("_chunk_agg").over(earlier).alias("_prev"))
    joined = within.join(prev, keys, "left")
    if how == "max":
        combined = F.greatest(F.col("_run"), F.col("_prev"))
    else:
        combined = F.coalesce(F.col("_run"), F.lit(0)) + F.coalesce(F.col("_prev"), F.lit(0))
    return joined.withColumn(out_col, combined).drop("_run", "_prev")


def chunked_running_max(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    chunk_col: str = CHUNK,
    inclusive: bool = True,
) -> DataFrame:
    return chunked_running(df, partition_cols, [order_col], value_col, out_col, "max", chunk_col, inclusive)


def mark_late(
    ticks: DataFrame,
    size_seconds: int = WINDOW_SECONDS,
    partition_col: str = "log_partition",
    order_col: str = "log_offset",
    time_col: str = "record_ts",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    clocks: DataFrame | None = None,
) -> DataFrame:
    """Add window_start, window_end, stream_time and is_late to keyed ticks.

    ticks must hold one row per position (partition_col, order_col).  Rows
    that carry _chunk (from distinct_positions) keep their layout; others
    are chunked and shuffled here.  clocks (partition_col, clock) holds the stream
    time that earlier ticks of a partition have reached.
    """
    if CHUNK not in ticks.columns:
        ticks = ticks.withColumn(CHUNK, offset_chunk(F.col(order_col), chunk_size)).repartition(partition_col, CHUNK)
    timed = chunked_running_max(ticks, [partition_col], order_col, time_col, "stream_time")
    if clocks is not None:
        timed = with_partition_state(timed, clocks.select(partition_col, "clock"), partition_col)
        timed = timed.withColumn("stream_time", F.greatest("stream_time", "clock")).drop("clock")
    start = window_start(F.col(time_col), size_seconds)
    return (
        timed.withColumn("window_start", start)
        .withColumn("window_end", window_end(F.col("window_start"), size_seconds))
        .withColumn("is_late", F.col("window_end") <= F.col("stream_time"))
    )
