"""Jobs over the summary update log and its readers' saved positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.operators import readers as R
from tickflow.operators import summarylog as M
from tickflow.operators.positions import distinct_positions
from tickflow.plans import ticks as tick_jobs
from tickflow.sources.tables import read_log, read_reader_commits, table_path
from tickflow.sources.tables_out import write_table
from tickflow.sources.workspace import materialize, new_work_dir

# The dashboard reader whose feed summary_log_to_feed delivers.
FEED_READER = "ops-console"


def summary_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, table_path(base_dir, "summary_log"))


def summary_log_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.summary_table(M.decode_summary_log(summary_log(spark, base_dir)))


def publish_summary_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the summary log once; write the typed table and the quarantine of unreadable records.

    Returns the written table.
    """
    out_dir = out_dir or new_work_dir(spark, "summary-table")
    decoded = materialize(M.decode_summary_log(summary_log(spark, base_dir)), "decoded-summaries")
    write_table(M.summary_table(decoded), f"{out_dir}/summaries", sort_by=["log_partition", "log_offset"])
    write_table(M.summary_quarantine(decoded), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/summaries")


def feed_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_DELIVERIES).parquet(table_path(base_dir, "feed_deliveries"))


def feed_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.delivery_lag(feed_deliveries(spark, base_dir), summary_log(spark, base_dir))


def undelivered_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates that the dashboard feed skipped for good."""
    return R.undelivered_updates(summary_log_to_table(spark, base_dir), feed_deliveries(spark, base_dir))


def dashboard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What dashboards showed for each symbol at any time."""
    return R.dashboard_history(summary_log_to_table(spark, base_dir), feed_deliveries(spark, base_dir))


def summary_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.summary_quarantine(M.decode_summary_log(summary_log(spark, base_dir)))


def latest_window_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latest_window_state(summary_log_to_table(spark, base_dir))


def latest_summary_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latest_summary_per_symbol(latest_window_state(spark, base_dir))


def summary_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.summary_replays(summary_log_to_table(spark, base_dir))


def summary_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.summary_reconciliation(latest_window_state(spark, base_dir), tick_jobs.window_summary(spark, base_dir))


def reader_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_reader_commits(spark, table_path(base_dir, "reader_commits"))


def reader_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.reader_positions(reader_commits(spark, base_dir))


def reader_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    log = summary_log(spark, base_dir).select("log_partition", "log_offset")
    positions = distinct_positions(log).drop("_chunk")
    return R.reader_lag(reader_positions(spark, base_dir), positions)


def summary_log_to_feed_batch(spark: SparkSession, base_dir: str, reader_id: str = FEED_READER) -> DataFrame:
    """The feed rows of one reader over the landed log, computed in one batch."""
    starts = R.reader_start_positions(reader_commits(spark, base_dir), reader_id)
    tail = R.tail_log(summary_log(spark, base_dir), starts)
    return M.summary_table(M.decode_summary_log(tail)).select(*schemas.FEED_COLUMNS)
