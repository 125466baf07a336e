"""Restartable streaming and table-writing jobs, run over everything landed.

Each job reads its sources as streams (or writes tables), keeps its checkpoint, state and output in a work folder, and
returns the output table it wrote.  Given the work folder of an earlier run, a job goes on where that run stopped and reads only what
has landed since; without one it starts afresh in a new folder under the session's checkpoint
directory.  With an interval in `every` a job keeps following its source instead of ending; see run_stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions import jsoncodec as J
from tickflow.operators import decode as D
from tickflow.operators import diagnostics as G
from tickflow.operators import merge as MG
from tickflow.operators import repair as RP
from tickflow.operators import summary as S
from tickflow.plans import ticks as tick_jobs
from tickflow.plans.summaries import FEED_READER, reader_commits
from tickflow.sources import sinks
from tickflow.sources.tables import read_log, read_quote_responses, read_watchlist, table_path
from tickflow.sources.workspace import materialize, new_work_dir
from tickflow.streaming import alerts, chain
from tickflow.streaming import quotes as SQ
from tickflow.streaming import summaries as SS
from tickflow.streaming import ticks as ST

# Files a micro-batch takes from a landing folder.
FILES_PER_TRIGGER = 16


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = table_path(base_dir, name)
    if name == "quote_responses":
        return read_quote_responses(spark, path, streaming=True, maxFilesPerTrigger=FILES_PER_TRIGGER)
    return read_log(spark, path, streaming=True, maxFilesPerTrigger=FILES_PER_TRIGGER)


def tick_stream_to_table(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, every: str | None = None, seconds: float | None = None
) -> DataFrame:
    """The typed tick table, kept up as the tick log lands."""
    work = work_dir or new_work_dir(spark, "tick-table")
    log = _stream(spark, base_dir, "tick_log")
    ST.tick_stream_to_table(spark, log, f"{work}/ticks", f"{work}/quarantine", f"{work}/checkpoint", every, seconds)
    return sinks.read_table(spark, f"{work}/ticks", ST.TICK_TABLE_SCHEMA).select(*schemas.TICK_COLUMNS)


def tick_stream_to_summary_log(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, every: str | None = None, seconds: float | None = None
) -> DataFrame:
    """The summary log, kept up as the tick log lands; with `every` it publishes each window's last update per interval."""
    work = work_dir or new_work_dir(spark, "summarizer")
    # All that has landed is one micro-batch, so files that landed out of offset order are still read in order.
    log = read_log(spark, table_path(base_dir, "tick_log"), streaming=True)
    ST.tick_stream_to_summary_log(
        spark, log, f"{work}/updates", f"{work}/quarantine", f"{work}/checkpoint", coalesce=every is not None, every=every, seconds=seconds
    )
    return ST.read_updates(spark, f"{work}/updates").select(*schemas.CHANGELOG_COLUMNS)


def quote_stream_to_tick_log(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, every: str | None = None, seconds: float | None = None
) -> DataFrame:
    """The keyed tick log, kept up as quote responses land."""
    work = work_dir or new_work_dir(spark, "quote-intake")
    watchlist = read_watchlist(spark, table_path(base_dir, "watchlist"))
    responses = _stream(spark, base_dir, "quote_responses")
    SQ.quote_stream_to_tick_log(
        spark, responses, watchlist, f"{work}/ticks", f"{work}/rejects", f"{work}/checkpoint", every=every, seconds=seconds
    )
    return SQ.read_ticks(spark, f"{work}/ticks").select(*schemas.QUOTE_TICK_COLUMNS)


def quote_stream_to_feed(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole chain from landed quote responses to the dashboard feed, each stage going on where it stopped."""
    work = work_dir or new_work_dir(spark, "quote-feed")
    # Responses are numbered in landing order; one micro-batch keeps that order whatever the files are.
    responses = read_quote_responses(spark, table_path(base_dir, "quote_responses"), streaming=True)
    feed = chain.quote_stream_to_feed(spark, responses, read_watchlist(spark, table_path(base_dir, "watchlist")), work)
    return feed.select(*schemas.SUMMARY_COLUMNS)


def summary_log_to_feed(
    spark: SparkSession,
    base_dir: str,
    reader_id: str = FEED_READER,
    work_dir: str | None = None,
    every: str | None = None,
    seconds: float | None = None,
) -> DataFrame:
    """One reader's dashboard feed, kept up as the summary log lands."""
    work = work_dir or new_work_dir(spark, "feed")
    landed = read_log(spark, table_path(base_dir, "summary_log"))
    ends = landed.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("end_offset"))
    SS.summary_log_to_feed(
        spark,
        _stream(spark, base_dir, "summary_log"),
        reader_commits(spark, base_dir),
        ends,
        reader_id,
        f"{work}/feed",
        f"{work}/commits",
        f"{work}/checkpoint",
        every,
        seconds,
    )
    return SS.read_feed(spark, f"{work}/feed").select(*schemas.FEED_COLUMNS)


def latest_window_state(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, every: str | None = None, seconds: float | None = None
) -> DataFrame:
    """The current summary of every window, kept up as the summary log lands."""
    work = work_dir or new_work_dir(spark, "window-state")
    log = _stream(spark, base_dir, "summary_log")
    SS.upsert_window_state(spark, log, f"{work}/state", f"{work}/checkpoint", every=every, seconds=seconds)
    return SS.read_window_state(spark, f"{work}/state")


def window_summary_watermark(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Window summaries under a global watermark, kept up as the tick log lands."""
    work = work_dir or new_work_dir(spark, "watermark-summary")
    SS.window_summary_watermark(spark, _stream(spark, base_dir, "tick_log"), f"{work}/summaries", f"{work}/checkpoint")
    return SS.read_watermark_summary(spark, f"{work}/summaries")


def price_move_alerts(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, every: str | None = None, seconds: float | None = None
) -> DataFrame:
    """An alert each time a watched symbol has moved by another 2 % of its price, kept up as the tick log lands."""
    work = work_dir or new_work_dir(spark, "price-alerts")
    # All that has landed is one micro-batch, so files that landed out of offset order are still read in order.
    log = read_log(spark, table_path(base_dir, "tick_log"), streaming=True)
    watchlist = read_watchlist(spark, table_path(base_dir, "watchlist"))
    alerts.price_move_alerts(spark, log, watchlist, f"{work}/prices", f"{work}/checkpoint", every=every, seconds=seconds)
    return alerts.read_alerts(spark, f"{work}/prices")


def tick_quarantine_replay(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Repair quarantined ticks and reissue every window summary that they change.

    Writes the repaired ticks in the columns of the tick table, what cannot be repaired with the reason, and the reissued summaries
    as summary-log records.  A later run with the same work folder adds only what was not repaired before and publishes only
    the windows that this changes.  Returns the last summary of every reissued window.
    """
    work = work_dir or new_work_dir(spark, "quarantine-replay")
    ticks_dir, left_dir, log_dir = f"{work}/ticks", f"{work}/quarantine", f"{work}/summary_log"
    sinks.init_table(spark, ticks_dir, ST.TICK_TABLE_SCHEMA)
    sinks.init_table(spark, left_dir, ST.BAD_RECORD_SCHEMA)
    sinks.init_table(spark, log_dir, schemas.REISSUED)
    decoded = tick_jobs.decoded_ticks(spark, base_dir, keep_value=True)
    marked = tick_jobs.marked_ticks(spark, base_dir, decoded=decoded.drop("value"))
    judged = materialize(RP.repair_ticks(D.bad_records(decoded)), "judged-ticks")
    done = sinks.read_table(spark, ticks_dir, ST.TICK_TABLE_SCHEMA)
    run = (done.agg(F.max(sinks.BATCH_COL)).first()[0] or 0) + 1
    repaired = judged.where("reason is null")
    fresh = materialize(repaired.join(done, MG.POSITION, "left_anti"), "repaired-ticks")
    kept = sinks.read_table(spark, left_dir, ST.BAD_RECORD_SCHEMA)
    unrepaired = judged.where("reason is not null").join(kept, MG.POSITION, "left_anti").select(*schemas.BAD_RECORD_COLUMNS)
    if not unrepaired.isEmpty():
        sinks.write_batch(unrepaired, left_dir, (kept.agg(F.max(sinks.BATCH_COL)).first()[0] or 0) + 1)
    if not fresh.isEmpty():
        placed = materialize(RP.place_repaired(repaired, marked), "placed-ticks")
        changed = placed.join(fresh, MG.POSITION, "left_semi")
        reissued = RP.reissued_summaries(placed, marked, changed)
        measures = [F.col(name) for name in schemas.SUMMARY_COLUMNS]
        reissued = reissued.withColumns({"key": F.col("symbol"), "value": J.summary_json(*measures)})
        sinks.write_batch(reissued, log_dir, run)
        # The repaired ticks go last: a run that stops before has published nothing that a later one would miss.
        nothing = {"symbol": F.lit(None).cast("string"), "quote_ts": F.lit(None).cast("timestamp")}
        sinks.write_batch(fresh.withColumns(nothing).select(*schemas.TICK_COLUMNS), ticks_dir, run)
    published = sinks.read_table(spark, log_dir, schemas.REISSUED)
    columns = [*schemas.SUMMARY_COLUMNS[:4], "repaired_ticks", *schemas.SUMMARY_COLUMNS[4:]]
    latest = published.groupBy("symbol", "window_start").agg(F.max_by(F.struct(*columns), sinks.BATCH_COL).alias("u"))
    return latest.select("u.*")


def tick_log_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "log-merge")
    MG.merge_log(spark, f"{work}/log", tick_jobs.tick_log(spark, base_dir), merge_id=0)
    return MG.read_log_table(spark, f"{work}/log")


def tick_log_to_summary_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch replay of the summarizer over the whole tick log.

    Writes the summary log (keyed by symbol, JSON values, with the typed
    update columns), the quarantine of bad records and the per-partition
    accounting of dropped records; returns the written summary log.
    """
    work = new_work_dir(spark, "replay")
    log = tick_jobs.tick_log(spark, base_dir)
    decoded_all = tick_jobs.decoded_ticks(spark, base_dir, keep_value=True)
    decoded = decoded_all.drop("value")
    marked = tick_jobs.marked_ticks(spark, base_dir, decoded=decoded)
    updates = ST.as_summary_log(S.window_changelog(marked))
    updates.write.mode("overwrite").partitionBy("log_partition").parquet(f"{work}/summary_log")
    D.bad_records(decoded_all).write.mode("overwrite").parquet(f"{work}/quarantine")
    G.tick_drop_accounting(log, decoded, marked).write.mode("overwrite").parquet(f"{work}/drops")
    written = spark.read.parquet(f"{work}/summary_log")
    return written.select(*schemas.CHANGELOG_COLUMNS, "value")
