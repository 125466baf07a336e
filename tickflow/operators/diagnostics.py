"""Diagnostics of the tick log: lateness, drops, copies, repeats, skew and staleness.

All of them are aggregations that combine map-side, so a hot key or a hot
partition adds rows to a task's partial result, not to one final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.timecols import millis_between, seconds_between
from tickflow.operators.decode import REASON

# Relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY:
# a tenth of the 1%-of-n error allowed, with sketches small enough to merge
# cheaply per key across many tasks.
PERCENTILE_ACCURACY = 1_000


def late_tick_report(marked: DataFrame) -> DataFrame:
    """Per record key and log partition: accepted and late ticks, worst lateness in ms."""
    lateness = F.when(F.col("is_late"), millis_between(F.col("stream_time"), F.col("record_ts")))
    return marked.groupBy("key", "log_partition").agg(
        F.count_if(~F.col("is_late")).alias("accepted"),
        F.count_if(F.col("is_late")).alias("late"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def tick_drop_accounting(log: DataFrame, decoded: DataFrame, marked: DataFrame) -> DataFrame:
    """Per log partition: rows, records, copies and where every record went.

    records = bad + null_key + late + accepted.
    """
    rows = log.groupBy("log_partition").agg(F.count(F.lit(1)).alias("rows"))
    records = decoded.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(REASON).isNotNull()).alias("bad"),
        F.count_if(F.col(REASON).isNull() & F.col("key").isNull()).alias("null_key"),
    )
    fates = marked.groupBy("log_partition").agg(
        F.count_if(F.col("is_late")).alias("late"),
        F.count_if(~F.col("is_late")).alias("accepted"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        rows.join(records, "log_partition", "left")
        .join(fates, "log_partition", "left")
        .select(
            "log_partition",
            "rows",
            F.coalesce("records", zero).alias("records"),
            (F.col("rows") - F.coalesce("records", zero)).alias("copies"),
            F.coalesce("bad", zero).alias("bad"),
            F.coalesce("null_key", zero).alias("null_key"),
            F.coalesce("late", zero).alias("late"),
            F.coalesce("accepted", zero).alias("accepted"),
        )
    )


def payload_key_mismatch(ticks: DataFrame) -> DataFrame:
    """Keyed ticks whose payload symbol is null or differs from the record key (exact text)."""
    keyed = ticks.filter(F.col("key").isNotNull())
    return keyed.filter(~F.col("symbol").eqNullSafe(F.col("key"))).select(
        "log_partition", "log_offset", "key", "symbol", "record_ts"
    )


def repeated_tick_payloads(positions: DataFrame) -> DataFrame:
    """(key, value) pairs found at two or more distinct log positions.

    positions: one row per (log_partition, log_offset).
    """
    rows = positions.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    first = F.struct("log_offset", "log_partition")
    return (
        rows.groupBy("key", "value")
        .agg(
            F.min_by("log_partition", first).alias("log_partition"),
            F.count(F.lit(1)).alias("records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.max("record_ts").alias("_last_ts"),
            F.min("record_ts").alias("_first_ts"),
        )
        .filter(F.col("records") >= 2)
        .select(
            "key",
            "log_partition",
            "records",
            "first_offset",
            "last_offset",
            millis_between(F.col("_last_ts"), F.col("_first_ts")).alias("span_ms"),
        )
    )


def tick_log_partition_stats(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Per log partition: size, offset and time extent, distinct keys and null-key records."""
    extent = log.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )
    keys = (
        log.filter(F.col("key").isNotNull())
        .groupBy("log_partition", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("log_partition")
        .agg(F.count(F.lit(1)).alias("keys"))
    )
    records = positions.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        extent.join(records, "log_partition", "left")
        .join(keys, "log_partition", "left")
        .select(
            "log_partition",
            "rows",
            F.coalesce("records", zero).alias("records"),
            "first_offset",
            "last_offset",
            "first_record_ts",
            "last_record_ts",
            F.coalesce("keys", zero).alias("keys"),
            F.coalesce("null_keys", zero).alias("null_keys"),
        )
    )


def quote_delay_percentiles(ticks: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per record key: tick count and approximate median and 95th percentile of record delay.

    delay = record_ts - quote_ts in seconds; the percentiles come from a
    mergeable sketch, each an actual delay of the key.
    """
    rows = ticks.filter(F.col("key").isNotNull() & F.col("quote_ts").isNotNull()).select(
        "key", seconds_between(F.col("record_ts"), F.col("quote_ts")).alias("delay_s")
    )
    agg = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("delay_s", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("key", "ticks", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p95_delay_s"))
