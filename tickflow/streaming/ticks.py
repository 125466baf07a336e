"""Streaming jobs over the tick log.

tick_stream_to_table decodes records as they land into the typed tick table
and the quarantine, each position once.

tick_stream_to_summary_log is the summarizer itself.  Every micro-batch runs
through the same distributed operators as a batch replay, starting from what
the last one left: the stream time of each log partition and the measures of
each open window.  Closed windows are forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions import jsoncodec as J
from tickflow.operators import decode as D
from tickflow.operators.lateness import WINDOW_SECONDS, mark_late
from tickflow.operators.positions import with_partition_state
from tickflow.operators.summary import keyed_by_record_key
from tickflow.operators.windowfold import CARRIED, changelog_windows
from tickflow.sources import sinks
from tickflow.sources.tables import spread
from tickflow.streaming import progress as P
from tickflow.streaming.runner import run_stream

TICK_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("quote_ts", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

BAD_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("tick_count", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("stream_time", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("price_sum", T.DoubleType()),
        T.StructField("size_sum", T.DoubleType()),
    ]
)

#: What became of every record: published, late, null_key, bad or out_of_order.
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)

CLOCK_SCHEMA = T.StructType([*P.SPAN_SCHEMA.fields, T.StructField("clock", T.TimestampType())])

WINDOW_SCHEMA = T.StructType([f for f in UPDATE_SCHEMA.fields if f.name in ("symbol", "window_start", "window_end", "log_partition", *CARRIED)])

POSITION = ["log_partition", "log_offset"]


def tick_stream_to_table(
    spark: SparkSession,
    log_stream: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    seconds: float | None = None,
) -> None:
    """Decode a streaming tick log into table_dir, bad records into quarantine_dir.

    A position written by an earlier batch (a re-landed copy) adds no row.  every and seconds: see run_stream.
    """
    sinks.init_table(spark, table_dir, TICK_TABLE_SCHEMA)
    sinks.init_table(spark, quarantine_dir, BAD_RECORD_SCHEMA)
    state_dir = f"{table_dir.rstrip('/')}-spans"

    def write(batch: DataFrame, batch_id: int) -> None:
        spans = P.read_state(spark, state_dir, P.SPAN_SCHEMA, batch_id)
        stored = (
            sinks.read_table(spark, table_dir, TICK_TABLE_SCHEMA, batch_id)
            .select(*POSITION)
            .unionByName(sinks.read_table(spark, quarantine_dir, BAD_RECORD_SCHEMA, batch_id).select(*POSITION))
        )
        decoded = D.decode_tick_log(P.unseen(spread(batch), spans, stored)).persist()
        try:
            sinks.write_batch(D.good_ticks(decoded).drop("_chunk").sortWithinPartitions(*POSITION), table_dir, batch_id)
            sinks.write_batch(D.bad_records(decoded), quarantine_dir, batch_id)
            P.write_state(P.grown_spans(spans, decoded), state_dir, batch_id)
        finally:
            decoded.unpersist()

    run_stream(log_stream, checkpoint_dir, write, every=every, seconds=seconds)


def as_summary_log(updates: DataFrame) -> DataFrame:
    """Add the log columns key, value (JSON) and record_ts (the stream time that the update was made at)."""
    measures = [F.col(c) for c in schemas.SUMMARY_COLUMNS]
    return updates.withColumns({"key": F.col("symbol"), "value": J.summary_json(*measures), "record_ts": F.col("stream_time")})


def last_update_per_window(updates: DataFrame) -> DataFrame:
    """The update with the largest offset (then partition) per symbol and window."""
    cols = updates.columns
    kept = updates.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct(*cols), F.struct("log_offset", "log_partition")).alias("u")
    )
    return kept.select(*[F.col("u")[c].alias(c) for c in cols])


def tick_stream_to_summary_log(
    spark: SparkSession,
    log_stream: DataFrame,
    updates_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    size_seconds: int = WINDOW_SECONDS,
    coalesce: bool = False,
    every: str | None = None,
    seconds: float | None = None,
) -> None:
    """Run the summarizer over a streaming tick log.

    Updates (keyed by symbol, JSON value) go to updates_dir and bad records to quarantine_dir, one retry-safe folder per
    micro-batch.  With coalesce=True each micro-batch publishes only the last update of every window it touched; with
    every="1 second" it is the commit interval.  every and seconds: see run_stream.

    A log partition is to arrive in offset order, as a message log delivers it.  A record that lands after later ones
    were read cannot enter its window any more and is quarantined as out_of_order; a landed copy adds
    nothing.  What became of each record is kept in the table `{updates_dir}-outcomes`.
    """
    base = updates_dir.rstrip("/")
    outcomes_dir, clocks_dir, windows_dir = f"{base}-outcomes", f"{base}-clocks", f"{base}-windows"
    sinks.init_table(spark, updates_dir, UPDATE_SCHEMA)
    sinks.init_table(spark, quarantine_dir, BAD_RECORD_SCHEMA)
    sinks.init_table(spark, outcomes_dir, OUTCOME_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        clocks = P.read_state(spark, clocks_dir, CLOCK_SCHEMA, batch_id)
        windows = P.read_state(spark, windows_dir, WINDOW_SCHEMA, batch_id)
        placed = with_partition_state(spread(batch), clocks.select("log_partition", "last_offset"))
        behind = placed.where("log_offset <= last_offset").drop("last_offset")
        if behind.select(*POSITION).isEmpty():
            behind = spark.createDataFrame([], schemas.LOG_ENVELOPE)
        else:
            behind = P.unseen(behind, clocks, sinks.read_table(spark, outcomes_dir, OUTCOME_SCHEMA, batch_id)).dropDuplicates(POSITION)
        ahead = placed.where("last_offset is null or log_offset > last_offset").drop("last_offset")
        decoded = D.decode_tick_log(ahead).persist()
        marked = mark_late(D.keyed_ticks(decoded), size_seconds, clocks=clocks).persist()
        try:
            updates = as_summary_log(changelog_windows(keyed_by_record_key(marked), open_windows=windows))
            if coalesce:
                updates = last_update_per_window(updates)
            sinks.write_batch(updates.select(*UPDATE_SCHEMA.fieldNames()), updates_dir, batch_id)
            misplaced = behind.withColumn("reason", F.lit("out_of_order")).select(*schemas.BAD_RECORD_COLUMNS)
            sinks.write_batch(D.bad_records(decoded).unionByName(misplaced), quarantine_dir, batch_id)

            unkeyed = decoded.where("reason is not null or key is null")
            outcomes = marked.select(*POSITION, F.when(F.col("is_late"), "late").otherwise("published").alias("outcome"))
            outcomes = outcomes.unionByName(unkeyed.select(*POSITION, F.when(F.col("reason").isNull(), "null_key").otherwise("bad").alias("outcome")))
            outcomes = outcomes.unionByName(behind.select(*POSITION, F.lit("out_of_order").alias("outcome")))
            sinks.write_batch(outcomes.sortWithinPartitions(*POSITION), outcomes_dir, batch_id)

            reached = clocks.select("log_partition", "clock").unionByName(marked.select("log_partition", F.col("record_ts").alias("clock")))
            reached = reached.groupBy("log_partition").agg(F.max("clock").alias("clock"))
            spans = P.grown_spans(clocks, decoded.select(*POSITION).unionByName(behind.select(*POSITION)))
            P.write_state(spans.join(reached, "log_partition", "left"), clocks_dir, batch_id)

            written = sinks.read_table(spark, updates_dir, UPDATE_SCHEMA).where(F.col(sinks.BATCH_COL) == batch_id)
            touched = last_update_per_window(written).select(*WINDOW_SCHEMA.fieldNames())
            held = touched.unionByName(windows.join(touched, ["symbol", "window_start"], "left_anti").select(*WINDOW_SCHEMA.fieldNames()))
            P.write_state(with_partition_state(held, reached).where("window_end > clock").drop("clock"), windows_dir, batch_id)
        finally:
            marked.unpersist()
            decoded.unpersist()

    run_stream(log_stream, checkpoint_dir, write, every=every, seconds=seconds)


def read_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    return sinks.read_table(spark, updates_dir, UPDATE_SCHEMA).select(*schemas.CHANGELOG_COLUMNS, "value")


def read_outcomes(spark: SparkSession, updates_dir: str) -> DataFrame:
    """What became of every record that the summarizer has read: log_partition, log_offset, outcome."""
    return sinks.read_table(spark, f"{updates_dir.rstrip('/')}-outcomes", OUTCOME_SCHEMA).drop(sinks.BATCH_COL)
