"""JSON payload codecs as Spark column expressions.

Payloads are parsed once into per-field VARIANT values with from_json, so
the JSON kind of every field (integer, decimal number, text, null, absent)
stays visible and strict typing rules can be checked without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.timecols import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, iso_with_zone_to_ts

#: Field of the digest that closes a payload when it is parsed.
GUARD = "_payload_md5"

ABSENT, NULL, INTEGER, NUMBER, TEXT, OTHER = "absent", "null", "integer", "number", "text", "other"


def with_parsed_fields(df: DataFrame, value_col: str, fields: list[str], prefix: str = "_f") -> DataFrame:
    """Parse a JSON payload once and add, per field, its VARIANT and JSON kind.

    Adds {prefix}_obj (one JSON object?), {prefix}_keys (top-level names),
    {prefix}_{field} (VARIANT) and {prefix}_{field}_kind.  Each step is its
    own projection, so the parse is not repeated for every derived column.
    """
    value = F.col(value_col)
    parsed = df.withColumn(f"{prefix}_keys", F.json_object_keys(value)).withColumn(
        f"{prefix}_j", guarded_objects(value, fields)
    )
    first, guard = F.get(f"{prefix}_j", F.lit(0)), F.get(f"{prefix}_j", F.lit(1))
    complete = (F.size(f"{prefix}_j") == 2) & first.isNotNull() & (guard[GUARD] == F.md5(value.cast("binary")))
    parsed = parsed.select(
        "*",
        (F.col(f"{prefix}_keys").isNotNull() & F.coalesce(complete, F.lit(False))).alias(f"{prefix}_obj"),
        *[first[f].alias(f"{prefix}_{f}") for f in fields],
    ).drop(f"{prefix}_j")
    typed = parsed.select("*", *[F.schema_of_variant(f"{prefix}_{f}").alias(f"{prefix}_{f}_type") for f in fields])
    return typed.select(
        *[c for c in typed.columns if not c.endswith("_type")],
        *[kind_of_type(F.col(f"{prefix}_{f}_type")).alias(f"{prefix}_{f}_kind") for f in fields],
    )


def drop_parsed(df: DataFrame, prefix: str = "_f") -> DataFrame:
    """Drop the parse helpers and fence the decoded columns.

    A filter on a decoded column (reason IS NULL, say) would otherwise be
    pushed below the projections with the JSON parse inlined into it, and the
    payload parsed twice.  Passing the row through a one-element inline()
    keeps filters above the parse.
    """
    kept = [c for c in df.columns if not c.startswith(f"{prefix}_")]
    return df.select(F.inline(F.array(F.struct(*kept))))


def guarded_objects(value: Column, fields: list[str]) -> Column:
    """Parse a payload as the first of two array elements, each named field as VARIANT.

    The JSON parser stops after one complete value and overlooks what follows it.  Inside an array,
    in front of a second object that holds the payload's digest, anything but one
    complete object breaks the array or moves the digest from its place.
    """
    schema = ", ".join([*(f"`{f}`: variant" for f in fields), f"`{GUARD}`: string"])
    array = F.concat(F.lit("["), value, F.lit(f',{{"{GUARD}":"'), F.md5(value.cast("binary")), F.lit('"}]'))
    return F.from_json(array, f"array<struct<{schema}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def kind_of_type(s: Column) -> Column:
    """JSON kind from the type name schema_of_variant gives (null: field absent)."""
    return (
        F.when(s.isNull(), F.lit(ABSENT))
        .when(s == "VOID", F.lit(NULL))
        .when(s == "BIGINT", F.lit(INTEGER))
        .when(s.startswith("DECIMAL") | (s == "DOUBLE"), F.lit(NUMBER))
        .when(s == "STRING", F.lit(TEXT))
        .otherwise(F.lit(OTHER))
    )


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_number(kind: Column) -> Column:
    return kind.isin(INTEGER, NUMBER)


def epoch_seconds_to_ts(v: Column) -> Column:
    """Epoch seconds (integer or decimal) to a timestamp, truncated to the microsecond."""
    secs = F.try_variant_get(v, "$", "decimal(38,18)")
    in_range = (secs >= F.lit(MIN_EPOCH_SECONDS)) & (secs <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_micros((secs * F.lit(1_000_000)).cast("bigint")))


def flexible_time(v: Column, kind: Column) -> Column:
    """A time field written as epoch seconds (integer or decimal) or ISO-8601 text with zone."""
    return F.when(is_number(kind), epoch_seconds_to_ts(v)).when(kind == TEXT, iso_with_zone_to_ts(as_text(v)))


def decimal_seconds(ts: Column) -> Column:
    """A timestamp as decimal epoch seconds with nine decimals (null stays null)."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(21,9)")


def to_json_all_fields(*fields: Column) -> Column:
    """JSON object of the given named columns, writing null fields too.

    Timestamps are written as ISO-8601 in UTC, whatever the session time zone.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX", "timeZone": "UTC"}
    return F.to_json(F.struct(*fields), options)


def summary_json(
    symbol: Column,
    average_price: Column,
    total_volume: Column,
    tick_count: Column,
    window_start: Column,
    window_end: Column,
    iso_times: bool = False,
) -> Column:
    """A window summary as the JSON record summary readers expect.

    Log records carry times as decimal epoch seconds; the dashboard feed
    carries ISO-8601 text (iso_times=True).
    """
    if iso_times:
        ws, we = window_start, window_end
    else:
        ws, we = decimal_seconds(window_start), decimal_seconds(window_end)
    return to_json_all_fields(
        symbol.alias("symbol"),
        average_price.alias("averagePrice"),
        total_volume.alias("totalVolume"),
        tick_count.alias("count"),
        ws.alias("windowStart"),
        we.alias("windowEnd"),
    )


def tick_json(symbol: Column, price: Column, volume: Column, quote_ts: Column) -> Column:
    """A tick as the JSON record the summarizer reads; time as decimal epoch seconds."""
    return to_json_all_fields(
        symbol.alias("symbol"),
        price.alias("price"),
        volume.alias("volume"),
        decimal_seconds(quote_ts).alias("timestamp"),
    )
