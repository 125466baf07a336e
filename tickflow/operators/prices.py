"""Prices of accepted ticks: bars without holes, the daily report and how symbols move together.

A tick whose price is not above 0 carries no price and is left out.  Within a record key, log_offset (then log_partition)
orders the ticks, so the first and last price are plain aggregates that combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timecols import MICROS
from tickflow.operators.lateness import WINDOW_SECONDS
from tickflow.sources.workspace import materialize

_DAY_MICROS = 86_400 * MICROS


def priced_ticks(marked: DataFrame) -> DataFrame:
    """Accepted ticks with a price, under their record key as `symbol`."""
    return marked.where("not is_late and price > 0").withColumn("symbol", F.col("key"))


def of_watched(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The rows whose symbol equals a watchlist symbol exactly (case and spaces count)."""
    return rows.join(watchlist.select("symbol"), "symbol", "left_semi")


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def _open_to_close() -> list[Column]:
    place = F.struct("log_offset", "log_partition")
    return [
        F.min_by("price", place).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", place).alias("close"),
        F.sum("volume").alias("total_volume"),
    ]


def price_bars(marked: DataFrame, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Opening, highest, lowest and closing price per record key and window, without holes inside a UTC day.

    marked: keyed ticks with windows of size_seconds.  A window without ticks between two others of the day repeats the
    close before it, with volume 0 and filled set.  A day's first and last bar always have ticks.
    """
    bars = priced_ticks(marked).groupBy("symbol", "window_start").agg(*_open_to_close())
    size = size_seconds * MICROS
    start = F.unix_micros("window_start")
    day = Window.partitionBy("symbol", utc_date(F.col("window_start"))).orderBy("window_start")
    until = F.coalesce(F.lead(start).over(day), start + size)
    starts = F.sequence(start, F.col("_until") - size, F.lit(size))
    spread_out = bars.withColumn("_until", until).select("*", F.posexplode(starts).alias("_k", "_at"))
    filled = F.col("_k") > 0
    price = lambda name: F.when(filled, F.col("close")).otherwise(F.col(name)).alias(name)
    return spread_out.select(
        "symbol",
        *[price(name) for name in ("open", "high", "low")],
        "close",
        F.when(filled, 0).otherwise(F.col("total_volume")).cast("long").alias("total_volume"),
        F.timestamp_micros("_at").alias("window_start"),
        F.timestamp_micros(F.col("_at") + size).alias("window_end"),
        filled.alias("filled"),
    )


def daily_report(marked: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each watched symbol's prices and volume per UTC date, and the change from its previous close.

    The previous close is that of the nearest earlier date with a tick; without one it and change_pct are null.
    """
    ticks = of_watched(priced_ticks(marked), watchlist)
    days = ticks.groupBy("symbol", utc_date(F.col("record_ts")).alias("trade_date")).agg(*_open_to_close())
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    names = watchlist.groupBy("symbol").agg(F.max("display_name").alias("display_name"))
    return (
        days.withColumn("previous_close", before)
        .join(names, "symbol")
        .select(
            *("symbol", "trade_date", "display_name", "open", "high", "low", "close", "total_volume", "previous_close"),
            ((F.col("close") - F.col("previous_close")) / F.col("previous_close") * 100).alias("change_pct"),
        )
    )


def symbol_correlation(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pearson correlation of the returns of every two watched symbols over the windows that both have.

    A return is a bar's close against the close of the bar before it on the same UTC date.  The correlation is null where only one
    window is shared or the shared returns of a symbol are all equal.  Windows meet by their start, so a task holds at most one
    row per watched symbol and window; the moments of a pair combine before the shuffle.
    """
    day = Window.partitionBy("symbol", utc_date(F.col("window_start"))).orderBy("window_start")
    change = F.col("close") / F.lag("close").over(day) - 1
    returns = of_watched(bars, watchlist).select("symbol", "window_start", change.alias("r")).where("r is not null")
    returns = materialize(returns, "returns")
    first = returns.select("window_start", F.col("symbol").alias("symbol_a"), F.col("r").alias("a"))
    second = returns.select("window_start", F.col("symbol").alias("symbol_b"), F.col("r").alias("b"))
    moments = (
        first.join(second, "window_start")
        .where("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("windows"),
            F.covar_pop("a", "b").alias("_ab"),
            *[F.stddev_pop(x).alias(f"_{x}") for x in "ab"],
            *[(F.min(x) < F.max(x)).alias(f"_{x}_moves") for x in "ab"],
        )
    )
    correlation = F.when(F.col("_a_moves") & F.col("_b_moves"), F.col("_ab") / F.col("_a") / F.col("_b"))
    return moments.select("symbol_a", "symbol_b", "windows", correlation.alias("correlation"))
