"""Repair quarantined ticks and recompute the window summaries that they change.

A bad record is repaired when its value is one complete JSON object whose price and volume each stand at most once and are absent,
null, a number or a number in quotes that the typed columns can hold.  Absent and null count as 0, a volume loses its fraction, and other
fields do not matter.  All else stays in quarantine with a reason: no_key, null_value, not_json_object or not_repairable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions import jsoncodec as J
from tickflow.functions.timecols import window_end, window_start
from tickflow.operators.lateness import WINDOW_SECONDS, chunked_running
from tickflow.operators.positions import CHUNK, DEFAULT_CHUNK_SIZE, offset_chunk
from tickflow.operators.windowfold import summarize_windows

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _number(field: str) -> Column:
    """The text of a number, quoted or not; '0' where it is absent or null, null where it is no number."""
    kind, text = F.col(f"_f_{field}_kind"), J.as_text(F.col(f"_f_{field}"))
    once = F.size(F.filter("_f_keys", lambda name: name == field)) <= 1
    value = F.when(kind.isin(J.ABSENT, J.NULL), "0").when(J.is_number(kind) | ((kind == J.TEXT) & text.rlike(_JSON_NUMBER)), text)
    return F.when(F.col("_f_obj") & once, value)


def repair_ticks(bad: DataFrame) -> DataFrame:
    """bad records with price and volume where they can be repaired, else with the reason why not."""
    parsed = J.with_parsed_fields(bad.drop("reason"), "value", ["price", "volume"])
    price = _number("price").try_cast("double")
    fixed = parsed.withColumns(
        {
            "price": F.when(F.abs(price) < float("inf"), price),
            "volume": F.coalesce(_number("volume").try_cast("decimal(38,6)"), _number("volume").try_cast("double").try_cast("decimal(38,6)")).try_cast("long"),
        }
    )
    reason = (
        F.when(F.col("key").isNull(), "no_key")
        .when(F.col("value").isNull(), "null_value")
        .when(~F.col("_f_obj"), "not_json_object")
        .when(F.col("price").isNull() | F.col("volume").isNull(), "not_repairable")
    )
    return J.drop_parsed(fixed.withColumn("reason", reason))


def place_repaired(
    repaired: DataFrame, marked: DataFrame, size_seconds: int = WINDOW_SECONDS, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Give repaired ticks their window, the stream time at their place in the log and whether they are late.

    marked: the keyed ticks.  Only these move stream time, so a repaired tick closes no window.
    """
    columns = ["key", "price", "volume", "log_partition", "log_offset", "record_ts"]
    clock = lambda rows, value: rows.select(*columns, value.alias("clock"))
    both = clock(marked, F.col("record_ts")).unionByName(clock(repaired, F.lit(None).cast("timestamp")))
    both = both.withColumn(CHUNK, offset_chunk(F.col("log_offset"), chunk_size))
    timed = chunked_running(both, ["log_partition"], ["log_offset"], "clock", "stream_time").where("clock is null")
    placed = timed.withColumn("window_start", window_start(F.col("record_ts"), size_seconds))
    placed = placed.withColumn("window_end", window_end(F.col("window_start"), size_seconds))
    late = F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False))
    return placed.withColumn("is_late", late).drop("clock", CHUNK)


def reissued_summaries(placed: DataFrame, marked: DataFrame, changed: DataFrame | None = None) -> DataFrame:
    """The summaries of all windows that repaired ticks change, over accepted and repaired ticks in log order.

    changed: the repaired ticks whose windows to summarize; by default all of them.
    """
    window = ["symbol", "window_start", "window_end"]
    columns = [F.col("key").alias("symbol"), *window[1:], "price", "volume", "log_offset", "log_partition"]
    on_time = lambda rows: rows.where("not is_late").select(*columns)
    mended = on_time(placed)
    counts = mended.groupBy(*window).agg(F.count("*").alias("repaired_ticks"))
    if changed is not None:
        counts = counts.join(on_time(changed), window, "left_semi")
    ticks = on_time(marked).unionByName(mended).join(counts.select(*window), window, "left_semi")
    return summarize_windows(ticks).join(counts, window).select(*schemas.SUMMARY_COLUMNS, "repaired_ticks")
