"""Dashboard readers of the summary log: saved positions, lag and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.timecols import MICROS, seconds_between
from tickflow.operators.lateness import chunked_running
from tickflow.operators.positions import CHUNK, DEFAULT_CHUNK_SIZE, offset_chunk
from tickflow.sources.workspace import materialize

POSITION = ["log_partition", "log_offset"]

#: Time that one task covers when a symbol's deliveries are put in order.
SHOWN_CHUNK_SECONDS = 3600


def reader_positions(commits: DataFrame) -> DataFrame:
    """Per reader and partition: the latest commit (ties: larger next_offset) and the commit count."""
    latest = F.max_by(F.struct("next_offset", "committed_at"), F.struct("committed_at", "next_offset"))
    kept = commits.groupBy("reader_id", "log_partition").agg(latest.alias("u"), F.count(F.lit(1)).alias("commits"))
    return kept.select(
        "reader_id",
        "log_partition",
        F.col("u.next_offset").alias("next_offset"),
        F.col("u.committed_at").alias("committed_at"),
        "commits",
    )


def reader_lag(positions: DataFrame, log_positions: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Records each reader still has to read per partition, and the partition's end offset.

    log_positions: distinct (log_partition, log_offset) of the summary log.
    The readers' positions go into the offset sequence as markers; a running
    count in offset order (chunked, so no partition is one task) gives the
    records before each marker, and lag = partition total - that count.
    """
    records = log_positions.select("log_partition", "log_offset", F.lit(None).cast("string").alias("reader_id"), F.lit(1).alias("_is_record"))
    markers = positions.select(
        "log_partition", F.col("next_offset").alias("log_offset"), "reader_id", F.lit(0).alias("_is_record")
    )
    seq = records.unionByName(markers).withColumn(CHUNK, offset_chunk(F.col("log_offset"), chunk_size))
    counted = chunked_running(
        seq,
        ["log_partition"],
        ["log_offset", "_is_record", "reader_id"],
        "_is_record",
        "_before",
        how="sum",
    )
    before = counted.filter(F.col("_is_record") == 0).select(
        "reader_id", "log_partition", F.col("log_offset").alias("next_offset"), "_before"
    )
    totals = log_positions.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("_total"), (F.max("log_offset") + 1).alias("end_offset")
    )
    return (
        positions.select("reader_id", "log_partition", "next_offset")
        .join(before, ["reader_id", "log_partition", "next_offset"], "left")
        .join(totals, "log_partition", "left")
        .select(
            "reader_id",
            "log_partition",
            "next_offset",
            "end_offset",
            (F.coalesce(F.col("_total"), F.lit(0)) - F.coalesce(F.col("_before"), F.lit(0))).cast("bigint").alias("lag"),
        )
    )


def reader_start_positions(commits: DataFrame, reader_id: str) -> DataFrame:
    """One reader's resume position per partition it has committed."""
    pos = reader_positions(commits.filter(F.col("reader_id") == F.lit(reader_id)))
    return pos.select("log_partition", "next_offset")


def tail_log(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records of a log at or after a reader's start offset in their partition.

    starts holds at most one row per log partition (log_partition,
    next_offset), so it is broadcast; partitions without a start give nothing.
    Tailing the raw log first means only delivered records are decoded.
    """
    return log.join(F.broadcast(starts), "log_partition").filter(F.col("log_offset") >= F.col("next_offset")).drop(
        "next_offset"
    )


def delivery_lag(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Per feed batch and log partition: how many updates it delivered, and how far they trailed their record time.

    A position counts once in each batch, at its first delivery there; deliveries without a log record are left out.
    """
    position = ["log_partition", "log_offset"]
    first = deliveries.groupBy("batch_id", *position).agg(F.min("delivered_at").alias("delivered_at"))
    records = log.groupBy(*position).agg(F.min("record_ts").alias("record_ts"))
    lag = first.join(records, position).withColumn("lag_s", seconds_between(F.col("delivered_at"), F.col("record_ts")))
    return lag.groupBy("batch_id", "log_partition").agg(
        F.count("*").alias("updates"), F.avg("lag_s").alias("mean_lag_s"), F.max("lag_s").alias("max_lag_s")
    )


def undelivered_updates(updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Readable updates that the feed passed over: later ones of their log partition were delivered, earlier ones too.

    updates: the typed summary table.  superseded tells whether dashboards still got a state of that symbol and window with at
    least as many ticks.
    """
    delivered = deliveries.groupBy(*POSITION).agg(F.lit(True).alias("delivered"))
    extents = deliveries.groupBy("log_partition").agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last"))
    columns = [*POSITION, "symbol", "window_start", "tick_count", "record_ts"]
    matched = materialize(updates.select(*columns).join(delivered, POSITION, "left"), "matched-updates")
    reached = matched.where("delivered").groupBy("symbol", "window_start").agg(F.max("tick_count").alias("reached"))
    missed = matched.where("delivered is null").join(extents, "log_partition").where("log_offset between first and last")
    superseded = F.coalesce(F.col("reached") >= F.col("tick_count"), F.lit(False))
    return missed.join(reached, ["symbol", "window_start"], "left").select(*columns, superseded.alias("superseded"))


def dashboard_history(updates: DataFrame, deliveries: DataFrame, chunk_seconds: int = SHOWN_CHUNK_SECONDS) -> DataFrame:
    """What dashboards showed for each symbol, from when until when, and whether an older state replaced a newer one.

    updates: the typed summary table.  A delivered update shows from delivered_at on; of several at one instant the one with the
    largest log_partition, then log_offset, shows.  Equal updates in a row are one showing.  Updates without a symbol or
    window_start never show.  A symbol's deliveries are ordered in chunks of time, so no task holds all of a busy symbol.
    """
    values = ["average_price", "total_volume", "tick_count", "window_start", "window_end"]
    readable = updates.where("symbol is not null and window_start is not null").select("symbol", *values, *POSITION)
    landed = deliveries.select(*POSITION, "delivered_at").distinct().join(readable, POSITION)
    shown = landed.groupBy("symbol", "delivered_at").agg(F.max_by(F.struct(*values), F.struct(*POSITION)).alias("shown"))
    at = F.unix_micros("delivered_at")
    shown = shown.select(
        "symbol",
        at.alias("at"),
        "shown",
        F.struct(at.alias("at"), "shown").alias("update"),
        F.struct("shown.window_start", "shown.tick_count").alias("state"),
        offset_chunk(at, chunk_seconds * MICROS).alias(CHUNK),
    )
    # The greatest earlier (time, update) is the update just before.
    follows = chunked_running(shown, ["symbol"], ["at"], "update", "before", inclusive=False)
    follows = chunked_running(follows, ["symbol"], ["at"], "state", "furthest", inclusive=False)
    starts = follows.where(~F.col("shown").eqNullSafe(F.col("before.shown")))
    # Read backwards, the greatest earlier negative time is the next start.
    backwards = starts.withColumns({CHUNK: -F.col(CHUNK), "back": -F.col("at")})
    ended = chunked_running(backwards, ["symbol"], ["back"], "back", "next", inclusive=False)
    return ended.select(
        "symbol",
        *[F.col(f"shown.{name}").alias(name) for name in values],
        F.timestamp_micros("at").alias("shown_from"),
        F.timestamp_micros(-F.col("next")).alias("shown_until"),
        F.coalesce(F.col("furthest") > F.col("state"), F.lit(False)).alias("went_back"),
    )
