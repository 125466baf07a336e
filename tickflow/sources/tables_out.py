"""Writers of the tables the jobs publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.workspace import materialize

DAY_COL = "window_day"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table, optionally partitioned and sorted within files."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _utc_day(ts: Column) -> Column:
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd")


def with_window_day(summaries: DataFrame) -> DataFrame:
    """The UTC day of window_start, the partition column of summary tables."""
    return summaries.withColumn(DAY_COL, _utc_day(F.col("window_start")))


def write_summary_table(summaries: DataFrame, path: str) -> None:
    write_table(with_window_day(summaries), path, partition_by=[DAY_COL], sort_by=["symbol", "window_start"])


def replace_summary_range(spark: SparkSession, path: str, rows: DataFrame, start, end) -> None:
    """Replace the rows of a day-partitioned summary table whose window_start is in [start, end).

    start and end are timestamp Columns.  Only the days the range touches
    are rewritten (dynamic partition overwrite); rows of those days outside
    the range are kept, and a day that is left without rows is emptied.  The merged days are materialized first, so the
    table is never read and overwritten by the same job.
    """
    existing = spark.read.parquet(path)
    in_range = (F.col("window_start") >= start) & (F.col("window_start") < end)
    new_rows = with_window_day(rows.filter(in_range))
    touched = existing.filter(F.col(DAY_COL).cast("string").between(_utc_day(start), _utc_day(end)))
    kept = touched.filter(~in_range)
    merged = materialize(kept.unionByName(new_rows.select(*existing.columns)), "summary-range")
    emptied = touched.select(DAY_COL).distinct().join(merged.select(DAY_COL).distinct(), DAY_COL, "left_anti").collect()
    for (day,) in emptied:
        existing.drop(DAY_COL).limit(0).write.mode("overwrite").parquet(f"{path}/{DAY_COL}={day}")
    (
        merged.sortWithinPartitions("symbol", "window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_COL)
        .parquet(path)
    )
