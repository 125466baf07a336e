"""Jobs over the landed tick log.

Each job takes (spark, base_dir), where base_dir holds one Parquet table per
name (tick_log.parquet, ...), and returns its result as a DataFrame.  Jobs
whose plans read the decoded or late-marked ticks in more than one branch
write them once as Parquet under spark.checkpoint.dir and read them back,
so the JSON is decoded once and each branch reads only its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.operators import decode as D
from tickflow.operators import diagnostics as G
from tickflow.operators import lateness as L
from tickflow.operators import prices as P
from tickflow.operators import summary as S
from tickflow.operators.positions import CHUNK, distinct_positions
from tickflow.sources.tables import read_log, read_watchlist, spread, table_path
from tickflow.sources.tables_out import replace_summary_range, write_summary_table, write_table
from tickflow.sources.workspace import materialize, new_work_dir


def tick_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, table_path(base_dir, "tick_log"))


def decoded_ticks(spark: SparkSession, base_dir: str, keep_value: bool = False) -> DataFrame:
    """Every distinct tick-log record, decoded (raw value only with keep_value); materialized."""
    decoded = D.decode_tick_log(spread(tick_log(spark, base_dir))).drop(CHUNK)
    return materialize(decoded if keep_value else decoded.drop("value"), "decoded-ticks")


def marked_ticks(
    spark: SparkSession,
    base_dir: str,
    size_seconds: int = L.WINDOW_SECONDS,
    decoded: DataFrame | None = None,
    reused: bool = True,
) -> DataFrame:
    """Keyed ticks with their window, stream time and late flag.

    Materialized when reused=True, for jobs whose plan reads them in more
    than one branch (the window fold does); single readers take them lazily.
    """
    if decoded is None:
        decoded = decoded_ticks(spark, base_dir)
    marked = L.mark_late(D.keyed_ticks(decoded), size_seconds).drop(CHUNK)
    return materialize(marked, "marked-ticks") if reused else marked


def tick_log_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.tick_log_to_table(spread(tick_log(spark, base_dir)))


def publish_tick_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the tick log once; write the typed tick table and the quarantine.

    The typed table is partitioned by log_partition and sorted by offset;
    returns the written typed table.
    """
    out_dir = out_dir or new_work_dir(spark, "tick-table")
    decoded = decoded_ticks(spark, base_dir, keep_value=True)
    write_table(D.good_ticks(decoded), f"{out_dir}/ticks", partition_by=["log_partition"], sort_by=["log_offset"])
    write_table(D.bad_records(decoded), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/ticks").select(*schemas.TICK_COLUMNS)


def tick_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.tick_bad_records(spread(tick_log(spark, base_dir)))


def late_tick_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return marked_ticks(spark, base_dir, reused=False).select(*schemas.LATE_COLUMNS)


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_summary(marked_ticks(spark, base_dir))


def window_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_changelog(marked_ticks(spark, base_dir))


def coalesce_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.coalesce_updates(window_changelog(spark, base_dir))


def window_summary_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_summary_mean(marked_ticks(spark, base_dir, reused=False))


def window_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_vwap(marked_ticks(spark, base_dir, reused=False))


def price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price chart: 5-minute bars per record key without holes inside a day."""
    return P.price_bars(marked_ticks(spark, base_dir, reused=False))


def daily_symbol_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The end-of-day report of the watchlist."""
    return P.daily_report(marked_ticks(spark, base_dir, reused=False), read_watchlist(spark, table_path(base_dir, "watchlist")))


def symbol_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely the prices of every two watched symbols move together."""
    return P.symbol_correlation(price_bars(spark, base_dir), read_watchlist(spark, table_path(base_dir, "watchlist")))


def window_summary_with_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_summary(marked_ticks(spark, base_dir), include_late=True)


def window_summary_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_summary(marked_ticks(spark, base_dir, size_seconds=3600))


def window_summary_quote_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.window_summary_quote_time(tick_log_to_table(spark, base_dir))


# Window summaries for one time range, with lateness judged over the whole log.
BACKFILL_START = "2026-03-02 14:30:00"
BACKFILL_END = "2026-03-02 21:00:00"


def window_summary_backfill(
    spark: SparkSession,
    base_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    summary_table: str | None = None,
) -> DataFrame:
    """window_summary rows with window_start in [start, end) (UTC), identical to a full run.

    The range filter applies after lateness: stream time depends on records
    outside the range, so the log is never cut to the range first.  In
    summary_table (a day-partitioned summary table) the range's rows are
    replaced and all other rows left as they are; without one a new table is written.
    """
    rows = materialize(S.in_time_range(S.window_summary(marked_ticks(spark, base_dir)), start, end), "backfill")
    if summary_table is None:
        write_summary_table(rows, f"{new_work_dir(spark, 'summary-table')}/summaries")
        return rows
    replace_summary_range(spark, summary_table, rows, S.utc_instant(start), S.utc_instant(end))
    return rows


def late_tick_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.late_tick_report(marked_ticks(spark, base_dir, reused=False))


def tick_drop_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = decoded_ticks(spark, base_dir)
    marked = marked_ticks(spark, base_dir, decoded=decoded, reused=False)
    return G.tick_drop_accounting(tick_log(spark, base_dir), decoded, marked)


def payload_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.payload_key_mismatch(tick_log_to_table(spark, base_dir))


def repeated_tick_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.repeated_tick_payloads(distinct_positions(tick_log(spark, base_dir)))


def tick_log_partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    log = tick_log(spark, base_dir)
    return G.tick_log_partition_stats(log, distinct_positions(log.select("key", "log_partition", "log_offset")))


def quote_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.quote_delay_percentiles(tick_log_to_table(spark, base_dir))
