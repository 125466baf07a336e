"""Window measures in arrival order, exact and safe for hot windows.

tick_count and total_volume are plain sums.  The average is the cent-rounded
running average (tickflow.functions.rounding), a sequential fold in arrival
order.  Collecting a whole window into one task would not survive a window
holding a large share of the log, so the fold is split:

1. Ranks.  Ticks are chunked by order value; row numbers and running sums inside each (window, chunk) plus prefix
   sums over a small per-chunk table give every tick its rank, running volume and the mean of the ticks before it.
   No task holds more than one chunk.
2. Fold.  A tick close to that mean cannot move the rounded average (rounding.can_move), and the more ticks a window has,
   the fewer can.  Only those that can, and the first tick of each chunk, go through the sequential fold; every
   other tick keeps the average of the last folded tick in its chunk.

Windows may start from the measures that an earlier run left (open_windows), so a log can be folded piece by piece.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.rounding import can_move, fold_ranked_prices, half_up_cents_py
from tickflow.operators.positions import DEFAULT_CHUNK_SIZE, offset_chunk

GROUP_COLS = ("symbol", "window_start", "window_end")
ORDER_COLS = ("log_offset", "log_partition")
GCHUNK = "_gchunk"


#: What a window needs to go on: its measures, and the sums of its prices and of their absolute values.
CARRIED = ("tick_count", "total_volume", "average_price", "price_sum", "size_sum")


def rank_in_windows(
    ticks: DataFrame,
    group_cols=GROUP_COLS,
    order_cols=ORDER_COLS,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    open_windows: DataFrame | None = None,
) -> DataFrame:
    """Add _n (rank in arrival order), running sums _v, _s and _m, _folds, _start, _n_all and _v_all.

    _start, on a window's first tick, is the average that the window starts from; open_windows has group_cols and the columns CARRIED.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = [*group_cols, GCHUNK]
    t = ticks.withColumn(GCHUNK, offset_chunk(F.col(order_cols[0]), chunk_size))
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"_v": F.sum("volume"), "_s": F.sum("price"), "_m": F.sum(F.abs("price"))}
    ranked = t.withColumns({"_n": F.row_number().over(w)} | {name: total.over(so_far) for name, total in sums.items()})
    # Built from the windowed rows so that both branches share one exchange.
    chunks = ranked.groupBy(*keys).agg(F.count("*").alias("_n"), *[total.alias(name) for name, total in sums.items()])
    if open_windows is None:
        chunks = chunks.select("*", *[F.lit(0).alias(f"_{name}") for name in CARRIED])
    else:
        carried = open_windows.select(*group_cols, *[F.col(name).alias(f"_{name}") for name in CARRIED])
        chunks = chunks.join(carried, group_cols, "left").fillna(0, [f"_{name}" for name in CARRIED])
    before = Window.partitionBy(*group_cols).orderBy(GCHUNK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    held = {"_n": "_tick_count", "_v": "_total_volume", "_s": "_price_sum", "_m": "_size_sum"}
    chunks = chunks.select(
        *keys,
        *[(F.coalesce(F.sum(name).over(before), F.lit(0)) + F.col(first)).alias(f"{name}0") for name, first in held.items()],
        *[(F.sum(name).over(whole) + F.col(held[name])).alias(f"{name}_all") for name in ("_n", "_v")],
        F.col("_tick_count").alias("_earlier"),
        F.col("_average_price").cast("double").alias("_start"),
    )
    ranked = ranked.withColumn("_first", F.col("_n") == 1).join(chunks, keys)
    ranked = ranked.withColumns({name: F.col(name) + F.col(f"{name}0") for name in held}).drop(*[f"{name}0" for name in held])
    moves = can_move(F.col("price"), F.col("_n"), F.col("_s"), F.col("_m"))
    starts = F.when(F.col("_n") == F.col("_earlier") + 1, F.col("_start"))
    return ranked.withColumns({"_folds": F.col("_first") | moves, "_start": starts}).drop("_first", "_earlier")


def summarize_windows(
    ticks: DataFrame,
    group_cols=GROUP_COLS,
    order_cols=ORDER_COLS,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """One row per group: average_price, total_volume, tick_count."""
    ranked = rank_in_windows(ticks, group_cols, order_cols, chunk_size)
    return ranked.filter("_folds").groupBy(*group_cols).agg(
        fold_ranked_prices(F.array_sort(F.collect_list(F.struct("_n", "price"))), F.lit(0.0)).alias("average_price"),
        F.max("_v_all").alias("total_volume"),
        F.max("_n_all").alias("tick_count"),
    )


def _running_averages(batches):
    """The fold over rows sorted by window and rank; `_start` is set on a window's first row."""
    average = 0.0
    for batch in batches:
        out = []
        for n, price, start in zip(*(batch.column(name).to_pylist() for name in ("_n", "price", "_start")), strict=True):
            if start is not None:
                average = start
            average = half_up_cents_py((average * (n - 1) + price) / n * 100.0)
            out.append(average)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.float64())], [*batch.schema.names, "average_price"])


def changelog_windows(
    ticks: DataFrame,
    group_cols=GROUP_COLS,
    order_cols=ORDER_COLS,
    carry_cols=("log_partition", "log_offset", "stream_time"),
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    open_windows: DataFrame | None = None,
) -> DataFrame:
    """One row per tick: the group's measures after that tick.

    Columns: group_cols, average_price, total_volume, tick_count, carry_cols; with open_windows also price_sum and size_sum.
    """
    group_cols = list(group_cols)
    carry_cols = [c for c in carry_cols if c not in group_cols] + ["_s", "_m"] * (open_windows is not None)
    ranked = rank_in_windows(ticks, group_cols, order_cols, chunk_size, open_windows)
    cols = [*group_cols, GCHUNK, "_n", "_v", *carry_cols]
    folding = ranked.filter("_folds").select(*cols, "price", "_start")
    folded = (
        folding.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "_n")
        .mapInArrow(_running_averages, T.StructType([*folding.schema.fields, T.StructField("average_price", T.DoubleType())]))
    )
    others = ranked.filter("not _folds").select(*cols, F.lit(None).cast("double").alias("average_price"))
    so_far = Window.partitionBy(*group_cols, GCHUNK).orderBy("_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return folded.select(*cols, "average_price").unionByName(others).select(
        *group_cols,
        F.last("average_price", ignorenulls=True).over(so_far).alias("average_price"),
        F.col("_v").alias("total_volume"),
        F.col("_n").alias("tick_count"),
        *[F.col(c).alias({"_s": "price_sum", "_m": "size_sum"}.get(c, c)) for c in carry_cols],
    )
