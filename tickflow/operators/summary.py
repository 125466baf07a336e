"""Window summaries, the per-tick changelog and its thinned update stream."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions.timecols import second_bucket, window_end, window_start
from tickflow.operators.positions import DEFAULT_CHUNK_SIZE
from tickflow.operators.windowfold import changelog_windows, summarize_windows

_TICK_MEASURE_COLS = ["price", "volume", "window_start", "window_end", "log_partition", "log_offset", "stream_time"]


def keyed_by_record_key(marked: DataFrame, include_late: bool = False) -> DataFrame:
    """Ticks grouped under their record key (case and spaces kept), never the payload symbol."""
    rows = marked if include_late else marked.filter(~F.col("is_late"))
    return rows.select(F.col("key").alias("symbol"), *_TICK_MEASURE_COLS)


def window_summary(marked: DataFrame, include_late: bool = False, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Final state per record key and window: tick_count, total_volume, rounded running average."""
    ticks = keyed_by_record_key(marked, include_late)
    return summarize_windows(ticks, chunk_size=chunk_size).select(*schemas.SUMMARY_COLUMNS)


def window_changelog(marked: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """One update per accepted tick: the window's measures right after that tick."""
    ticks = keyed_by_record_key(marked)
    return changelog_windows(ticks, chunk_size=chunk_size).select(*schemas.CHANGELOG_COLUMNS)


def coalesce_updates(changelog: DataFrame) -> DataFrame:
    """The updates a one-second commit interval emits.

    Per symbol, window and second of stream time, only the update with the
    largest log_offset (then log_partition) is kept, unchanged.  This is a
    plain aggregation, so a hot window is combined map-side.
    """
    cols = schemas.CHANGELOG_COLUMNS
    bucketed = changelog.withColumn("_second", second_bucket(F.col("stream_time")))
    kept = bucketed.groupBy("symbol", "window_start", "_second").agg(
        F.max_by(F.struct(*cols), F.struct("log_offset", "log_partition")).alias("u")
    )
    return kept.select(*[F.col("u")[c].alias(c) for c in cols])


def window_summary_mean(marked: DataFrame) -> DataFrame:
    """Window summary with the plain mean of accepted prices rounded once to cents.

    Order-independent and mergeable, so it aggregates map-side with no fold.
    """
    ticks = keyed_by_record_key(marked)
    return (
        ticks.groupBy("symbol", "window_start", "window_end")
        .agg(
            F.round(F.avg("price"), 2).alias("average_price"),
            F.sum("volume").alias("total_volume"),
            F.count(F.lit(1)).alias("tick_count"),
        )
        .select(*schemas.SUMMARY_COLUMNS)
    )


def window_vwap(marked: DataFrame) -> DataFrame:
    """Volume-weighted average price of the accepted ticks per record key and window; null without volume.

    turnover and total_volume add up over windows, so longer spans need no ticks.
    """
    sums = keyed_by_record_key(marked).groupBy("symbol", "window_start", "window_end").agg(
        F.sum(F.col("price") * F.col("volume")).alias("turnover"), F.sum("volume").alias("total_volume")
    )
    vwap = F.when(F.col("total_volume") != 0, F.col("turnover") / F.col("total_volume"))
    return sums.select("symbol", vwap.alias("vwap"), "turnover", "total_volume", "window_start", "window_end")


def window_summary_quote_time(
    ticks: DataFrame, size_seconds: int = 300, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Summaries on the payload's quote time: every keyed tick with a quote time counts.

    ticks: the typed tick table.  No tick is late; the fold runs in log_offset order.
    """
    keyed = ticks.filter(F.col("key").isNotNull() & F.col("quote_ts").isNotNull())
    rows = keyed.select(
        F.col("key").alias("symbol"),
        "price",
        "volume",
        window_start(F.col("quote_ts"), size_seconds).alias("window_start"),
        "log_partition",
        "log_offset",
    ).withColumn("window_end", window_end(F.col("window_start"), size_seconds))
    return summarize_windows(rows, chunk_size=chunk_size).select(*schemas.SUMMARY_COLUMNS)


def utc_instant(text: str):
    """A timestamp literal for 'YYYY-MM-DD HH:MM:SS' read as UTC, whatever the session time zone."""
    when = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    delta = when - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def in_time_range(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose window_start lies in [start, end), both read as UTC."""
    return summaries.filter((F.col("window_start") >= utc_instant(start)) & (F.col("window_start") < utc_instant(end)))
