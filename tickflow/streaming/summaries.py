"""Streaming jobs over the summary log: the dashboard feed, the current-state
table kept by upsert, and the watermark-based summarizer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions import jsoncodec as J
from tickflow.operators import decode as D
from tickflow.operators import readers as R
from tickflow.operators import summarylog as M
from tickflow.operators.positions import with_partition_state
from tickflow.sources import sinks
from tickflow.streaming.runner import run_stream

FEED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("tick_count", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("reader_id", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("tick_count", T.LongType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
    ]
)


def summary_log_to_feed(
    spark: SparkSession,
    summary_stream: DataFrame,
    saved_commits: DataFrame,
    log_ends: DataFrame,
    reader_id: str,
    feed_dir: str,
    commits_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    seconds: float | None = None,
) -> None:
    """Deliver every readable update at or after the reader's positions to the feed.

    saved_commits: the readers' saved positions so far; log_ends: per log
    partition, the offset after the last landed record, where a partition
    the reader never committed starts.  The start positions are saved on the
    first run and hold for all later ones; a partition that appears later is
    read from its beginning.  Records may land in any order; one that was
    delivered before is not delivered again.  Each batch writes its feed rows
    (with the JSON message, ISO-8601 times) and the reader's new positions,
    both replaced if the batch is retried.
    """
    sinks.init_table(spark, feed_dir, FEED_SCHEMA)
    sinks.init_table(spark, commits_dir, COMMIT_SCHEMA)
    known = R.reader_start_positions(saved_commits, reader_id)
    initial = log_ends.join(known.select("log_partition"), "log_partition", "left_anti").select(
        "log_partition", F.col("end_offset").alias("next_offset")
    )
    starts_dir = f"{commits_dir.rstrip('/')}-start"
    known.unionByName(initial).write.mode("ignore").parquet(starts_dir)
    starts = spark.read.schema("log_partition int, next_offset long").parquet(starts_dir)
    position = ["log_partition", "log_offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        mine = sinks.read_table(spark, commits_dir, COMMIT_SCHEMA, batch_id).drop(sinks.BATCH_COL)
        begun = with_partition_state(batch, starts).where("log_offset >= coalesce(next_offset, 0)").drop("next_offset")
        updates = M.summary_table(M.decode_summary_log(begun))
        low, high = batch.agg(F.min("log_offset"), F.max("log_offset")).first()
        delivered = sinks.read_table(spark, feed_dir, FEED_SCHEMA, batch_id).where(F.col("log_offset").between(low, high))
        rows = updates.select(*schemas.FEED_COLUMNS).join(delivered.select(*position), position, "left_anti")
        rows = rows.select(*schemas.FEED_COLUMNS).persist()
        try:
            message = J.summary_json(
                F.col("symbol"),
                F.col("average_price"),
                F.col("total_volume"),
                F.col("tick_count"),
                F.col("window_start"),
                F.col("window_end"),
                iso_times=True,
            )
            sinks.write_batch(rows.withColumn("message", message), feed_dir, batch_id)
            reached = rows.select("log_partition", (F.col("log_offset") + 1).alias("next_offset"))
            reached = reached.unionByName(mine.select("log_partition", "next_offset"))
            advanced = reached.groupBy("log_partition").agg(F.max("next_offset").alias("next_offset"))
            sinks.write_batch(
                advanced.select(
                    F.lit(reader_id).alias("reader_id"), "log_partition", "next_offset", F.current_timestamp().alias("committed_at")
                ),
                commits_dir,
                batch_id,
            )
        finally:
            rows.unpersist()

    run_stream(summary_stream, checkpoint_dir, write, every=every, seconds=seconds)


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sinks.read_table(spark, feed_dir, FEED_SCHEMA).drop(sinks.BATCH_COL)


#: Batches after which the state table is folded into one base.
COMPACT_AFTER = 16

_BASE_SCHEMA = T.StructType([T.StructField("base", T.LongType())])


def upsert_window_state(
    spark: SparkSession,
    summary_stream: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    compact_after: int = COMPACT_AFTER,
    every: str | None = None,
    seconds: float | None = None,
) -> None:
    """Keep the current state per (symbol, window_start) by upsert, batch by batch.

    The table is merge-on-read: each batch stores its best update per key
    (largest tick_count, then latest record_ts, log_partition, log_offset)
    and read_window_state folds what is stored the same way.  The fold is
    associative, so the table equals a one-batch build of the log.

    Every compact_after batches all of it is folded into a base table.  Readers take the last base that is
    complete and the batches after it, so they read about as many rows as there are windows.
    """
    sinks.init_table(spark, state_dir, STATE_SCHEMA)
    sinks.init_table(spark, f"{state_dir.rstrip('/')}-base", STATE_SCHEMA)
    sinks.init_table(spark, f"{state_dir.rstrip('/')}-bases", _BASE_SCHEMA)
    columns = STATE_SCHEMA.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        best = M.latest_window_state_with_rank(M.summary_table(M.decode_summary_log(batch)))
        sinks.write_batch(best.select(*columns), state_dir, batch_id)
        if (batch_id + 1) % compact_after == 0:
            compact_window_state(spark, state_dir, batch_id)

    run_stream(summary_stream, checkpoint_dir, write, every=every, seconds=seconds)


def compact_window_state(spark: SparkSession, state_dir: str, through_batch: int) -> None:
    """Fold the batches up to through_batch into a new base.

    The base is named in the list of bases only once it is written in full; until then readers use the one before.
    """
    base = state_dir.rstrip("/")
    whole = M.latest_window_state_with_rank(_stored_window_state(spark, state_dir, through_batch))
    sinks.write_batch(whole.select(*STATE_SCHEMA.fieldNames()), f"{base}-base", through_batch)
    sinks.write_batch(spark.createDataFrame([(through_batch,)], _BASE_SCHEMA), f"{base}-bases", through_batch)


def _stored_window_state(spark: SparkSession, state_dir: str, through_batch: int | None = None) -> DataFrame:
    """Candidates for the current state: the last complete base and the batches after it."""
    base = state_dir.rstrip("/")
    bases = sinks.read_table(spark, f"{base}-bases", _BASE_SCHEMA, through_batch)
    last = bases.agg(F.max("base")).first()[0]
    batches = sinks.read_table(spark, state_dir, STATE_SCHEMA, None if through_batch is None else through_batch + 1)
    if last is None:
        return batches
    folded = sinks.read_table(spark, f"{base}-base", STATE_SCHEMA).where(F.col(sinks.BATCH_COL) == last)
    return folded.unionByName(batches.where(F.col(sinks.BATCH_COL) > last))


def read_window_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return M.latest_window_state(_stored_window_state(spark, state_dir))


def watermark_summary_stream(log_stream: DataFrame, size: str = "5 minutes", delay: str = "0 seconds") -> DataFrame:
    """Window summaries under Spark's global event-time watermark, all in the JVM.

    Unlike the per-partition stream-time rule, the watermark is global and
    advances between micro-batches, so which ticks count as late depends on
    how the stream is cut.  Each window is its own state row of fixed size: the
    count and the sums of volume and price.  The average is the plain mean rounded
    once to cents, since the order-dependent one would need every price in the state.
    """
    ticks = (
        D.with_tick_payload(log_stream)
        .select("key", "price", "volume", "log_partition", "log_offset", "record_ts", D.REASON)
        .filter(F.col(D.REASON).isNull() & F.col("key").isNotNull())
    )
    # Exact copies share position and record time; keying the dedup on the
    # event time lets the watermark evict its state.
    agg = (
        ticks.withWatermark("record_ts", delay)
        .dropDuplicates(["log_partition", "log_offset", "record_ts"])
        .groupBy(F.col("key").alias("symbol"), F.window("record_ts", size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("tick_count"),
            F.sum("volume").alias("total_volume"),
            F.avg("price").alias("_mean"),
        )
    )
    return agg.select(
        "symbol",
        F.round("_mean", 2).alias("average_price"),
        "total_volume",
        "tick_count",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def window_summary_watermark(spark: SparkSession, log_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run watermark_summary_stream in update mode; each batch stores its updated windows."""
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("average_price", T.DoubleType()),
            T.StructField("total_volume", T.LongType()),
            T.StructField("tick_count", T.LongType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
        ]
    )
    sinks.init_table(spark, out_dir, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.select(*schemas.SUMMARY_COLUMNS), out_dir, batch_id)

    run_stream(watermark_summary_stream(log_stream), checkpoint_dir, write, output_mode="update")


def read_watermark_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last stored update of each window."""
    schema = T.StructType([f for f in STATE_SCHEMA.fields if f.name in schemas.SUMMARY_COLUMNS])
    rows = sinks.read_table(spark, out_dir, schema)
    kept = rows.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct(*schemas.SUMMARY_COLUMNS), F.struct(sinks.BATCH_COL, "tick_count")).alias("u")
    )
    return kept.select(*[F.col("u")[c].alias(c) for c in schemas.SUMMARY_COLUMNS])
