"""From landed quote responses to the keyed tick log.

A response yields a tick when its symbol is on the watchlist exactly (case
and spaces count), its status is 200 and its body is a JSON object whose c
is a number and whose v and t are integers, each present, absent or null
(absent or null read as 0; other fields are ignored).  Every other response
is quarantined with the first reason that applies:

    not_watched      symbol not exactly a watchlist symbol
    no_status        status null (the call timed out)
    bad_status       status other than 200
    empty_body       body null, empty or only white space
    unreadable_body  anything else: not a JSON object, quoted numbers, fractional v or t
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions import jsoncodec as J
from tickflow.functions.timecols import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, millis_between
from tickflow.operators.lateness import mark_late
from tickflow.operators.positions import DEFAULT_CHUNK_SIZE
from tickflow.operators.sequence import with_previous
from tickflow.operators.windowfold import summarize_windows
from tickflow.sources.broadcasting import small_side

QUOTE_FIELDS = ["c", "v", "t"]
DEFAULT_LOG_PARTITIONS = 12


def log_partition_of(key, partitions: int = DEFAULT_LOG_PARTITIONS):
    """The log partition of a record key: a hash of the key alone."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def decode_quotes(responses: DataFrame, watchlist: DataFrame, log_partitions: int = DEFAULT_LOG_PARTITIONS) -> DataFrame:
    """Distinct responses (by seq) with their tick columns and a reject reason (null for ticks)."""
    distinct = responses.dropDuplicates(["seq"])
    watched = small_side(watchlist.select(F.col("symbol").alias("_w")).distinct())
    joined = distinct.join(watched, distinct["symbol"] == watched["_w"], "left")
    body = F.col("body")
    p = J.with_parsed_fields(joined, "body", QUOTE_FIELDS)
    kc, kv, kt = F.col("_f_c_kind"), F.col("_f_v_kind"), F.col("_f_t_kind")
    p = p.withColumn("_f_t_long", J.as_long(F.col("_f_t")))
    t = F.col("_f_t_long")
    t_ok = kt.isin(J.ABSENT, J.NULL) | ((kt == J.INTEGER) & t.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS))
    body_ok = (
        F.coalesce(F.col("_f_obj"), F.lit(False))
        & kc.isin(J.ABSENT, J.NULL, J.INTEGER, J.NUMBER)
        & kv.isin(J.ABSENT, J.NULL, J.INTEGER)
        & t_ok
    )
    reason = (
        F.when(F.col("_w").isNull(), F.lit("not_watched"))
        .when(F.col("status").isNull(), F.lit("no_status"))
        .when(F.col("status") != 200, F.lit("bad_status"))
        .when(body.isNull() | (F.regexp_replace(body, r"\s", "") == ""), F.lit("empty_body"))
        .when(~body_ok, F.lit("unreadable_body"))
    )
    p = p.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    price = F.coalesce(J.as_double(F.col("_f_c")), F.lit(0.0))
    volume = F.coalesce(J.as_long(F.col("_f_v")), F.lit(0).cast("bigint"))
    quote_ts = F.timestamp_seconds(F.coalesce(t, F.lit(0).cast("bigint")))
    decoded = p.select(
        "seq",
        "symbol",
        "status",
        "fetched_at",
        F.when(ok, price).alias("price"),
        F.when(ok, volume).alias("volume"),
        F.when(ok, quote_ts).alias("quote_ts"),
        "reason",
        log_partition_of(F.col("symbol"), log_partitions).alias("log_partition"),
    )
    return J.drop_parsed(decoded)


def quotes_to_ticks(decoded: DataFrame) -> DataFrame:
    """Ticks keyed by symbol, record time = fetch time, value = the tick as JSON."""
    ticks = decoded.filter(F.col("reason").isNull())
    return ticks.select(
        "seq",
        F.col("symbol").alias("key"),
        "price",
        "volume",
        "quote_ts",
        F.col("fetched_at").alias("record_ts"),
        J.tick_json(F.col("symbol"), F.col("price"), F.col("volume"), F.col("quote_ts")).alias("value"),
        "log_partition",
    )


def quote_rejects(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select("seq", "symbol", "status", "fetched_at", "reason")


def stale_quote_refetches(ticks: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Ticks whose quote time equals that of the key's previous tick in seq order."""
    t = with_previous(ticks, ["key"], "seq", ["quote_ts", "record_ts"], "_prev", chunk_size)
    return t.filter(F.col("quote_ts") == F.col("_prev.quote_ts")).select(
        "seq",
        "key",
        "quote_ts",
        F.col("_prev.seq").alias("previous_seq"),
        millis_between(F.col("record_ts"), F.col("_prev.record_ts")).alias("gap_ms"),
    )


def quotes_to_window_summary(ticks: DataFrame, size_seconds: int = 300, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Window summaries straight from quote ticks, each symbol its own partition in seq order."""
    marked = mark_late(ticks, size_seconds, partition_col="key", order_col="seq", chunk_size=chunk_size)
    rows = marked.filter(~F.col("is_late")).select(
        F.col("key").alias("symbol"), "price", "volume", "window_start", "window_end", "seq"
    )
    return summarize_windows(rows, order_cols=("seq",), chunk_size=chunk_size).select(*schemas.SUMMARY_COLUMNS)


def poll_coverage(
    responses: DataFrame, ticks: DataFrame, watchlist: DataFrame, opens: int = 52_200, closes: int = 75_600, size_seconds: int = 300
) -> DataFrame:
    """Share of session windows in which each watched symbol had a successful quote, per session day.

    The session runs from `opens` to `closes`, in seconds of the UTC day; its days are those with any response in it.
    """
    second = lambda ts: F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    day = lambda ts: F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    within = lambda df, ts: df.where((second(ts) >= opens) & (second(ts) < closes)).withColumn("session_date", day(ts))
    days = within(responses.select("fetched_at"), F.col("fetched_at")).select("session_date").distinct()
    quoted = within(ticks.select("key", "record_ts"), F.col("record_ts"))
    slot = F.floor((second(F.col("record_ts")) - opens) / size_seconds)
    covered = quoted.groupBy(F.col("key").alias("symbol"), "session_date").agg(F.count_distinct(slot).alias("covered_windows"))
    # Days are few: every symbol gets the list of them.
    every = watchlist.select("symbol").distinct().withColumn("session_date", F.explode(F.array(*[F.lit(r[0]) for r in days.collect()]).cast("array<date>")))
    found = F.coalesce("covered_windows", F.lit(0)).cast("long")
    share = found / F.lit(float((closes - opens) // size_seconds))
    return every.join(covered, ["symbol", "session_date"], "left").select("symbol", "session_date", found.alias("covered_windows"), share.alias("coverage"))
