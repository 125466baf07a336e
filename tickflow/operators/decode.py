"""Decode the raw tick log into typed ticks, quarantining bad records.

A tick payload is good when it is one JSON object whose field names
(case-sensitive, none repeated) are among symbol, price, volume and
timestamp, with symbol text or null, price a JSON number that a double can hold, volume a JSON
integer and timestamp null, epoch seconds (integer or decimal, truncated to
the microsecond) or ISO-8601 text with zone.  Absent price or volume reads
as 0, absent symbol or timestamp as null.  Anything else is a bad record,
kept with its raw value and the first reason that applies:

    null_value       the value is null
    not_json_object  not one complete JSON object (including `null`, truncated text)
    unknown_field    a field other than the four above
    bad_type         a known field twice, or a value of the wrong kind
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions import jsoncodec as J
from tickflow.operators.positions import CHUNK, DEFAULT_CHUNK_SIZE, distinct_positions

REASON = "reason"


def with_tick_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add symbol, price, volume, quote_ts and reason decoded from a tick payload."""
    p = J.with_parsed_fields(df, value_col, schemas.TICK_FIELDS)
    value = F.col(value_col)
    known = F.array(*[F.lit(f) for f in schemas.TICK_FIELDS])
    keys = F.col("_f_keys")
    kind = {f: F.col(f"_f_{f}_kind") for f in schemas.TICK_FIELDS}
    ts = F.col("_f_timestamp")
    p = p.withColumn("_f_quote_ts", J.flexible_time(ts, kind["timestamp"]))
    types_ok = (
        kind["symbol"].isin(J.ABSENT, J.NULL, J.TEXT)
        & kind["price"].isin(J.ABSENT, J.INTEGER, J.NUMBER)
        & (F.coalesce(F.abs(J.as_double(F.col("_f_price"))), F.lit(0.0)) < F.lit(float("inf")))
        & kind["volume"].isin(J.ABSENT, J.INTEGER)
        & (kind["timestamp"].isin(J.ABSENT, J.NULL) | F.col("_f_quote_ts").isNotNull())
    )
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.coalesce(F.col("_f_obj"), F.lit(False)), F.lit("not_json_object"))
        .when(F.size(F.array_except(keys, known)) > 0, F.lit("unknown_field"))
        .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit("bad_type"))
        .when(~types_ok, F.lit("bad_type"))
    )
    p = p.withColumn(REASON, reason)
    good = F.col(REASON).isNull()
    p = p.select(
        "*",
        F.when(good, J.as_text(F.col("_f_symbol"))).alias("symbol"),
        F.when(good, F.coalesce(J.as_double(F.col("_f_price")), F.lit(0.0))).alias("price"),
        F.when(good, F.coalesce(J.as_long(F.col("_f_volume")), F.lit(0).cast("bigint"))).alias("volume"),
        F.when(good, F.col("_f_quote_ts")).alias("quote_ts"),
    )
    return J.drop_parsed(p)


def decode_tick_log(log: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every distinct record of a tick log with its decoded fields and reason.

    reason is null for good records.  Payloads are parsed where they are read, so the shuffle that brings copies together
    moves typed columns; only bad records keep their raw value.  The result keeps the helper column
    _chunk and is partitioned by (log_partition, _chunk).
    """
    raw_if_bad = F.when(F.col(REASON).isNotNull(), F.col("value")).alias("value")
    decoded = with_tick_payload(log).select(
        "key", raw_if_bad, "symbol", "price", "volume", "quote_ts", "log_partition", "log_offset", "record_ts", REASON
    )
    return distinct_positions(decoded, chunk_size)


def good_ticks(decoded: DataFrame) -> DataFrame:
    """The typed tick table: good records only, in the tick-table columns (plus _chunk)."""
    extra = [CHUNK] if CHUNK in decoded.columns else []
    return decoded.filter(F.col(REASON).isNull()).select(*schemas.TICK_COLUMNS, *extra)


def bad_records(decoded: DataFrame) -> DataFrame:
    """The quarantine: bad records with position, raw value and reason."""
    return decoded.filter(F.col(REASON).isNotNull()).select(*schemas.BAD_RECORD_COLUMNS)


def keyed_ticks(decoded: DataFrame) -> DataFrame:
    """Good ticks with a record key: the input of windowing and lateness."""
    return good_ticks(decoded).filter(F.col("key").isNotNull())


def tick_log_to_table(log: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE, on_error: str = "quarantine") -> DataFrame:
    """The typed tick table.

    on_error="quarantine" leaves bad records to tick_bad_records;
    on_error="fail" stops the job at the first bad record, naming its position.
    """
    decoded = decode_tick_log(log, chunk_size)
    if on_error == "fail":
        message = F.concat(
            F.lit("bad tick record at partition "),
            F.col("log_partition").cast("string"),
            F.lit(" offset "),
            F.col("log_offset").cast("string"),
            F.lit(": "),
            F.col(REASON),
        )
        decoded = decoded.withColumn(REASON, F.when(F.col(REASON).isNotNull(), F.raise_error(message)))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return good_ticks(decoded).drop(CHUNK)


def tick_bad_records(log: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    return bad_records(decode_tick_log(log, chunk_size))
