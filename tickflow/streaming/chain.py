"""The whole chain as one restartable job: quotes to tick log, to summary log, to the dashboard feed.

Every stage is a stream of its own that reads the log the stage before wrote, and saves its progress in its own folder.  A stop
at any point loses nothing: the next run lets each stage go on where it was, and what a stage writes again
after a stop has the same log positions, which the next stage knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.sources.sinks import BATCH_COL
from tickflow.sources.tables import read_log
from tickflow.streaming import quotes as SQ
from tickflow.streaming import summaries as SS
from tickflow.streaming import ticks as ST

FEED_READER = "feed"


def _written_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """A log that a stage wrote in batches, as a stream; all new batches at once, so that offsets stay in order."""
    return read_log(spark, f"{log_dir}/{BATCH_COL}=*", streaming=True)


def quotes_to_ticks(spark: SparkSession, responses: DataFrame, watchlist: DataFrame, work_dir: str) -> None:
    """First stage: the tick log, each symbol its own partition in seq order, and the rejected responses."""
    SQ.quote_stream_to_tick_log(
        spark, responses, watchlist, f"{work_dir}/tick_log", f"{work_dir}/quote_rejects", f"{work_dir}/checkpoints/quotes", log_partitions=None
    )


def ticks_to_summaries(spark: SparkSession, work_dir: str) -> None:
    """Second stage: the summary log, one update per accepted tick."""
    ST.tick_stream_to_summary_log(
        spark, _written_log(spark, f"{work_dir}/tick_log"), f"{work_dir}/summary_log", f"{work_dir}/bad_ticks", f"{work_dir}/checkpoints/ticks"
    )


def summaries_to_feed(spark: SparkSession, work_dir: str) -> None:
    """Third stage: every update, from the first one on, as a feed row with its JSON message."""
    none = spark.createDataFrame([], "reader_id string, log_partition int, next_offset long, committed_at timestamp")
    ends = spark.createDataFrame([], "log_partition int, end_offset long")
    log = _written_log(spark, f"{work_dir}/summary_log")
    SS.summary_log_to_feed(spark, log, none, ends, FEED_READER, f"{work_dir}/feed", f"{work_dir}/feed_positions", f"{work_dir}/checkpoints/feed")


def quote_stream_to_feed(spark: SparkSession, responses: DataFrame, watchlist: DataFrame, work_dir: str) -> DataFrame:
    """Run all stages over what has landed since the last run with this work_dir; return the whole feed."""
    quotes_to_ticks(spark, responses, watchlist, work_dir)
    ticks_to_summaries(spark, work_dir)
    summaries_to_feed(spark, work_dir)
    return SS.read_feed(spark, f"{work_dir}/feed")
