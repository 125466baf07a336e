"""Jobs whose result SQL cannot state exactly: round trips, rank bounds and laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tickflow.operators.merge import merge_log, read_log_table
from tickflow.plans import quotes as PQ
from tickflow.plans import streams as PX
from tickflow.plans import ticks as PT
from tickflow.sources.tables import read_log


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_quote_ticks_value_round_trip(spark, odd_dir):
    ticks = PQ.quotes_to_tick_log(spark, odd_dir)
    j = F.from_json("value", "symbol string, price double, volume bigint, timestamp decimal(21,9)")
    decoded = ticks.select("*", j.alias("j"))
    mismatched = decoded.filter(
        (F.col("j.symbol") != F.col("key"))
        | (F.col("j.price") != F.col("price"))
        | (F.col("j.volume") != F.col("volume"))
        | (F.timestamp_micros((F.col("j.timestamp") * 1_000_000).cast("bigint")) != F.col("quote_ts"))
    )
    assert mismatched.count() == 0
    # A key always lands in the same log partition.
    assert ticks.groupBy("key").agg(F.countDistinct("log_partition").alias("n")).filter("n > 1").count() == 0
    # Ticks and rejects split the distinct seqs.
    rejects = PQ.quote_rejects(spark, odd_dir)
    seqs = spark.read.parquet(os.path.join(odd_dir, "quote_responses.parquet")).select("seq").distinct().count()
    assert ticks.count() + rejects.count() == seqs
    assert ticks.join(rejects, "seq").count() == 0


def test_quote_delay_percentiles_rank_bounds(spark, odd_dir):
    got = {r.key: r for r in PT.quote_delay_percentiles(spark, odd_dir).collect()}
    ticks = PT.tick_log_to_table(spark, odd_dir).filter("key is not null and quote_ts is not null")
    delays = ticks.select("key", ((F.unix_micros("record_ts") - F.unix_micros("quote_ts")) / 1e6).alias("d"))
    per_key = {}
    for r in delays.collect():
        per_key.setdefault(r.key, []).append(r.d)
    assert set(per_key) == set(got)
    for key, ds in per_key.items():
        ds.sort()
        n = len(ds)
        assert got[key].ticks == n
        for q, value in ((0.5, got[key].p50_delay_s), (0.95, got[key].p95_delay_s)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks, (key, value)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_replay_writes_changelog_with_json(spark, odd_dir):
    replay = PX.tick_log_to_summary_log(spark, odd_dir)
    cols, got = spark_rows(replay.drop("value"))
    _, want = spark_rows(PT.window_changelog(spark, odd_dir).select(*cols))
    assert got == want
    j = F.from_json(
        "value",
        "symbol string, averagePrice double, totalVolume bigint, count bigint, windowStart decimal(21,9), windowEnd decimal(21,9)",
    )
    checked = replay.select("*", j.alias("j")).filter(
        (F.col("j.symbol") != F.col("symbol"))
        | (F.col("j.averagePrice") != F.col("average_price"))
        | (F.col("j.totalVolume") != F.col("total_volume"))
        | (F.col("j.count") != F.col("tick_count"))
        | (F.timestamp_micros((F.col("j.windowStart") * 1_000_000).cast("bigint")) != F.col("window_start"))
    )
    assert checked.count() == 0
    assert replay.filter(~F.col("value").contains('"windowEnd":17')).count() == 0


def test_merge_is_idempotent_in_any_batches(spark, odd_dir, tmp_path):
    log = read_log(spark, os.path.join(odd_dir, "tick_log.parquet"))
    table = str(tmp_path / "log")
    merge_log(spark, table, log.filter("log_partition < 6"), merge_id=0)
    merge_log(spark, table, log, merge_id=1)
    merge_log(spark, table, log, merge_id=2)
    merge_log(spark, table, log.filter("log_partition >= 3"), merge_id=1)
    merged = read_log_table(spark, table)
    cols, got = spark_rows(merged)
    _, want = spark_rows(log.dropDuplicates(["log_partition", "log_offset"]).select(*cols))
    assert got == want


def test_watermark_summary_counts_every_decoded_tick_in_one_batch(spark, odd_dir):
    # With everything in one micro-batch the watermark drops nothing.
    got = PX.window_summary_watermark(spark, odd_dir)
    cols, got_rows = spark_rows(got.drop("average_price"))
    _, want = spark_rows(PT.window_summary_with_late(spark, odd_dir).select(*cols))
    assert got_rows == want
    # The average is the plain mean of all prices, rounded once.
    start = F.window("record_ts", "5 minutes")["start"].alias("window_start")
    means = PT.tick_log_to_table(spark, odd_dir).groupBy(F.col("key").alias("symbol"), start).agg(F.avg("price").alias("mean"))
    off = got.join(means, ["symbol", "window_start"]).where("abs(average_price - mean) > 0.005000001 + abs(mean) * 1e-12")
    assert off.count() == 0


def test_changelog_laws(spark, odd_dir):
    cl = PT.window_changelog(spark, odd_dir)
    summary = PT.window_summary(spark, odd_dir)
    last = cl.groupBy("symbol", "window_start").agg(F.max_by(F.struct(*summary.columns), "tick_count").alias("u")).select("u.*")
    _, a = spark_rows(last)
    _, b = spark_rows(summary.select(*last.columns))
    assert a == b
    coalesced = PT.coalesce_updates(spark, odd_dir)
    assert coalesced.join(cl, ["log_partition", "log_offset"], "left_anti").count() == 0
    late = PT.late_tick_filter(spark, odd_dir)
    assert late.filter(~F.col("is_late")).count() == cl.count()


def test_backfill_replaces_only_its_range(spark, odd_dir, tmp_path):
    from tickflow.sources.tables_out import write_summary_table

    table = str(tmp_path / "summaries")
    full = PT.window_summary(spark, odd_dir)
    # A stale table: every average off by one dollar.
    write_summary_table(full.withColumn("average_price", F.col("average_price") + 1), table)
    PT.window_summary_backfill(spark, odd_dir, summary_table=table)
    after = spark.read.parquet(table).drop("window_day")
    in_range = (F.col("window_start") >= F.lit("2026-03-02 14:30:00").cast("timestamp")) & (
        F.col("window_start") < F.lit("2026-03-02 21:00:00").cast("timestamp")
    )
    cols, got_in = spark_rows(after.filter(in_range))
    _, want_in = spark_rows(full.filter(in_range).select(*cols))
    assert got_in == want_in
    _, got_out = spark_rows(after.filter(~in_range).select(*cols))
    _, want_out = spark_rows(full.filter(~in_range).withColumn("average_price", F.col("average_price") + 1).select(*cols))
    assert got_out == want_out


def test_merge_splits_a_hot_partition(spark, tmp_path):
    log = spark.range(800).selectExpr(
        "'k' AS key", "'v' AS value", "0 AS log_partition", "id AS log_offset", "timestamp_seconds(id) AS record_ts"
    )
    table = str(tmp_path / "hot")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merge_log(spark, table, log, merge_id=0, chunk_size=50)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    merged = read_log_table(spark, table)
    assert merged.count() == 800
    rows_by_file = [r["count"] for r in merged.groupBy(F.input_file_name()).count().collect()]
    assert max(rows_by_file) < 800


def test_backfill_empties_days_without_new_rows(spark, tmp_path):
    from tickflow.operators.summary import utc_instant
    from tickflow.sources.tables_out import replace_summary_range, write_summary_table

    table = str(tmp_path / "summaries")
    days = ["2026-03-01 10:00:00", "2026-03-02 10:00:00", "2026-03-03 10:00:00"]
    rows = spark.createDataFrame([("A", d) for d in days], "symbol string, at string").select("symbol", F.to_timestamp("at").alias("window_start"))
    write_summary_table(rows, table)
    replace_summary_range(spark, table, rows.limit(0), utc_instant("2026-03-02 00:00:00"), utc_instant("2026-03-03 00:00:00"))
    assert sorted(str(r.window_day) for r in spark.read.parquet(table).collect()) == ["2026-03-01", "2026-03-03"]
