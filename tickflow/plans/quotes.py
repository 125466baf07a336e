"""Jobs over landed quote responses and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas

from tickflow.operators import quotes as Q
from tickflow.sources.tables import read_quote_responses, read_watchlist, table_path
from tickflow.sources.tables_out import write_table
from tickflow.sources.workspace import materialize, new_work_dir


def decoded_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = read_quote_responses(spark, table_path(base_dir, "quote_responses"))
    return Q.decode_quotes(responses, read_watchlist(spark, table_path(base_dir, "watchlist")))


def quotes_to_tick_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quotes_to_ticks(decoded_quotes(spark, base_dir))


def publish_quote_ticks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn landed responses into the tick log and the quarantine of rejects.

    The tick log is written in the log envelope (key = symbol, JSON value,
    offsets following seq), partitioned by log_partition and sorted by
    offset; rejects keep their reason.  Returns the ticks as written.
    """
    out_dir = out_dir or new_work_dir(spark, "quote-ticks")
    decoded = materialize(decoded_quotes(spark, base_dir), "decoded-quotes")
    ticks = Q.quotes_to_ticks(decoded).withColumn("log_offset", F.col("seq"))
    write_table(ticks, f"{out_dir}/tick_log", partition_by=["log_partition"], sort_by=["log_offset"])
    write_table(Q.quote_rejects(decoded), f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/tick_log").select(*schemas.QUOTE_TICK_COLUMNS)


def quote_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quote_rejects(decoded_quotes(spark, base_dir))


def stale_quote_refetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.stale_quote_refetches(quotes_to_tick_log(spark, base_dir))


def quotes_to_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quotes_to_window_summary(quotes_to_tick_log(spark, base_dir))


def quote_poll_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = read_quote_responses(spark, table_path(base_dir, "quote_responses"))
    watchlist = read_watchlist(spark, table_path(base_dir, "watchlist"))
    return Q.poll_coverage(responses, quotes_to_tick_log(spark, base_dir), watchlist)
