"""The summary update log: decoding, current state, replays and reconciliation.

A summary payload is readable when it is one JSON object in which symbol is
text, averagePrice a number, totalVolume and count integers, and windowStart
and windowEnd epoch seconds (integer or decimal) or ISO-8601 text with zone.
Other fields are ignored; absent or null numbers read as 0, absent or null
symbol and times as null.  Unreadable records are quarantined with a reason:
null_value, not_json_object or bad_type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions import jsoncodec as J
from tickflow.functions.timecols import MICROS
from tickflow.operators.lateness import chunked_running
from tickflow.operators.positions import CHUNK, DEFAULT_CHUNK_SIZE, distinct_positions, offset_chunk

_MEASURES = ["average_price", "total_volume", "tick_count", "window_end"]

# Record-time span of one chunk when ordering updates by record time.
UPDATE_CHUNK_MICROS = 1 * MICROS


def decode_summary_log(log: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every distinct summary-log record with decoded fields and a reason (null when readable)."""
    positions = distinct_positions(log, chunk_size).drop(CHUNK)
    p = J.with_parsed_fields(positions, "value", schemas.SUMMARY_FIELDS)
    value = F.col("value")
    k = {f: F.col(f"_f_{f}_kind") for f in schemas.SUMMARY_FIELDS}
    v = {f: F.col(f"_f_{f}") for f in schemas.SUMMARY_FIELDS}
    p = p.withColumn("_f_ws", J.flexible_time(v["windowStart"], k["windowStart"])).withColumn(
        "_f_we", J.flexible_time(v["windowEnd"], k["windowEnd"])
    )
    types_ok = (
        k["symbol"].isin(J.ABSENT, J.NULL, J.TEXT)
        & k["averagePrice"].isin(J.ABSENT, J.NULL, J.INTEGER, J.NUMBER)
        & k["totalVolume"].isin(J.ABSENT, J.NULL, J.INTEGER)
        & k["count"].isin(J.ABSENT, J.NULL, J.INTEGER)
        & (k["windowStart"].isin(J.ABSENT, J.NULL) | F.col("_f_ws").isNotNull())
        & (k["windowEnd"].isin(J.ABSENT, J.NULL) | F.col("_f_we").isNotNull())
    )
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.coalesce(F.col("_f_obj"), F.lit(False)), F.lit("not_json_object"))
        .when(~types_ok, F.lit("bad_type"))
    )
    p = p.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    zero = F.lit(0).cast("bigint")
    decoded = p.select(
        "key",
        F.when(ok, J.as_text(v["symbol"])).alias("symbol"),
        F.when(ok, F.coalesce(J.as_double(v["averagePrice"]), F.lit(0.0))).alias("average_price"),
        F.when(ok, F.coalesce(J.as_long(v["totalVolume"]), zero)).alias("total_volume"),
        F.when(ok, F.coalesce(J.as_long(v["count"]), zero)).alias("tick_count"),
        F.when(ok, F.col("_f_ws")).alias("window_start"),
        F.when(ok, F.col("_f_we")).alias("window_end"),
        "log_partition",
        "log_offset",
        "record_ts",
        "value",
        "reason",
    )
    return J.drop_parsed(decoded)


def summary_table(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).select(*schemas.SUMMARY_TABLE_COLUMNS)


def summary_quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(*schemas.BAD_RECORD_COLUMNS)


def latest_window_state(updates: DataFrame) -> DataFrame:
    """One row per (symbol, window_start): the update with the largest tick_count.

    Ties go to the latest record_ts, then the largest log_partition and
    log_offset.  A max_by aggregation, so it merges batch by batch: folding
    a new batch into the previous state gives the same table.
    """
    rows = updates.filter(F.col("symbol").isNotNull() & F.col("window_start").isNotNull())
    rank = F.struct("tick_count", "record_ts", "log_partition", "log_offset")
    kept = rows.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct(*_MEASURES, "record_ts", "log_partition", "log_offset"), rank).alias("u")
    )
    return kept.select(
        "symbol",
        *[F.col("u")[c].alias(c) for c in ["average_price", "total_volume", "tick_count"]],
        "window_start",
        F.col("u.window_end").alias("window_end"),
    )


def latest_window_state_with_rank(updates: DataFrame) -> DataFrame:
    """latest_window_state plus the ranking columns, the form a state table stores."""
    rows = updates.filter(F.col("symbol").isNotNull() & F.col("window_start").isNotNull())
    rank = F.struct("tick_count", "record_ts", "log_partition", "log_offset")
    keep = [*_MEASURES, "record_ts", "log_partition", "log_offset"]
    kept = rows.groupBy("symbol", "window_start").agg(F.max_by(F.struct(*keep), rank).alias("u"))
    return kept.select("symbol", "window_start", *[F.col("u")[c].alias(c) for c in keep])


def latest_summary_per_symbol(state: DataFrame) -> DataFrame:
    """Each symbol's row with the largest window_start, unchanged."""
    kept = state.groupBy("symbol").agg(F.max_by(F.struct(*schemas.SUMMARY_COLUMNS), F.col("window_start")).alias("u"))
    return kept.select(*[F.col("u")[c].alias(c) for c in schemas.SUMMARY_COLUMNS])


def summary_replays(updates: DataFrame, chunk_micros: int = UPDATE_CHUNK_MICROS) -> DataFrame:
    """Updates whose count is at most the largest count of an earlier update of the window.

    Order: record_ts, then log_partition, then log_offset.  Computed as an
    exclusive running max over record-time chunks, so a window with very
    many updates spreads over many tasks.
    """
    rows = updates.filter(F.col("symbol").isNotNull() & F.col("window_start").isNotNull())
    rows = rows.withColumn(CHUNK, offset_chunk(F.unix_micros("record_ts"), chunk_micros))
    prior = chunked_running(
        rows,
        ["symbol", "window_start"],
        ["record_ts", "log_partition", "log_offset"],
        "tick_count",
        "prior_max_count",
        how="max",
        inclusive=False,
    )
    return prior.filter(F.col("tick_count") <= F.col("prior_max_count")).select(
        "log_partition", "log_offset", "symbol", "window_start", "tick_count", "prior_max_count"
    )


def summary_reconciliation(state: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Published state against summaries recomputed from ticks, per symbol and window."""
    a = state.select(
        "symbol",
        "window_start",
        F.col("tick_count").alias("log_tick_count"),
        F.col("total_volume").alias("log_total_volume"),
        F.col("average_price").alias("log_average_price"),
        F.lit(True).alias("_in_log"),
    )
    b = recomputed.select(
        "symbol",
        "window_start",
        F.col("tick_count").alias("tick_tick_count"),
        F.col("total_volume").alias("tick_total_volume"),
        F.col("average_price").alias("tick_average_price"),
        F.lit(True).alias("_in_ticks"),
    )
    both = a.join(b, ["symbol", "window_start"], "full_outer")
    same = (
        (F.col("log_tick_count") == F.col("tick_tick_count"))
        & (F.col("log_total_volume") == F.col("tick_total_volume"))
        & (F.col("log_average_price") == F.col("tick_average_price"))
    )
    status = (
        F.when(F.col("_in_ticks").isNull(), F.lit("only_log"))
        .when(F.col("_in_log").isNull(), F.lit("only_ticks"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select(
        "symbol",
        "window_start",
        "log_tick_count",
        "log_total_volume",
        "log_average_price",
        "tick_tick_count",
        "tick_total_volume",
        "tick_average_price",
        status.alias("status"),
    )
