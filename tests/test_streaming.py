"""Streaming jobs equal their batch counterparts however the input is cut and restarted."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from landing import land, split_by
from tickflow.plans import quotes as PQ
from tickflow.plans import summaries as PS
from tickflow.plans import ticks as PT
from tickflow.sources.tables import read_log, read_quote_responses, read_reader_commits, read_watchlist
from tickflow.streaming import quotes as SQ
from tickflow.streaming import summaries as SS
from tickflow.streaming import ticks as ST


def _log_stream(spark, folder):
    return read_log(spark, folder, streaming=True, maxFilesPerTrigger=1)


@pytest.fixture(scope="module")
def tick_pieces(data_root):
    table = pq.read_table(os.path.join(data_root, "odd", "tick_log.parquet"))
    pieces = split_by(table, "log_offset", 5)
    # Re-land some records of the first file again later, as exact copies.
    pieces.append(pieces[0].slice(0, 40))
    return pieces


def test_tick_stream_to_table_across_restart(spark, data_root, tmp_path, tick_pieces):
    base = os.path.join(data_root, "odd")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(landing, tick_pieces[:2])
    args = (f"{out}/ticks", f"{out}/bad", f"{out}/ckpt")
    ST.tick_stream_to_table(spark, _log_stream(spark, landing), *args)
    land(landing, tick_pieces[2:], start_index=2)
    ST.tick_stream_to_table(spark, _log_stream(spark, landing), *args)
    from tickflow.sources import sinks

    got_cols, got = spark_rows(sinks.read_table(spark, f"{out}/ticks", ST.TICK_TABLE_SCHEMA).drop("batch_id"))
    _, want = spark_rows(PT.tick_log_to_table(spark, base).select(*got_cols))
    assert got == want
    bad_cols, got_bad = spark_rows(sinks.read_table(spark, f"{out}/bad", ST.BAD_RECORD_SCHEMA).drop("batch_id"))
    _, want_bad = spark_rows(PT.tick_bad_records(spark, base).select(*bad_cols))
    assert got_bad == want_bad


def test_summarizer_stream_equals_batch_changelog(spark, data_root, tmp_path, tick_pieces):
    base = os.path.join(data_root, "odd")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    args = (f"{out}/updates", f"{out}/bad", f"{out}/ckpt")
    land(landing, tick_pieces[:3])
    ST.tick_stream_to_summary_log(spark, _log_stream(spark, landing), *args)
    land(landing, tick_pieces[3:], start_index=3)
    ST.tick_stream_to_summary_log(spark, _log_stream(spark, landing), *args)
    updates = ST.read_updates(spark, f"{out}/updates")
    cols, got = spark_rows(updates.drop("value"))
    _, want = spark_rows(PT.window_changelog(spark, base).select(*cols))
    assert got == want
    # The published JSON decodes to the row's own measures.
    from pyspark.sql import functions as F

    decoded = updates.select(
        "symbol", "average_price", "tick_count", F.from_json("value", "symbol string, averagePrice double, count bigint").alias("j")
    )
    bad = decoded.filter(
        (F.col("j.symbol") != F.col("symbol"))
        | (F.col("j.averagePrice") != F.col("average_price"))
        | (F.col("j.count") != F.col("tick_count"))
    )
    assert bad.count() == 0


def test_quote_stream_equals_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(base, "quote_responses.parquet"))
    pieces = split_by(table, "seq", 4)
    pieces.append(pieces[1].slice(0, 30))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    watchlist = read_watchlist(spark, os.path.join(base, "watchlist.parquet"))
    args = (f"{out}/ticks", f"{out}/rejects", f"{out}/ckpt")
    land(landing, pieces[:2])
    SQ.quote_stream_to_tick_log(spark, read_quote_responses(spark, landing, streaming=True, maxFilesPerTrigger=1), watchlist, *args)
    land(landing, pieces[2:], start_index=2)
    SQ.quote_stream_to_tick_log(spark, read_quote_responses(spark, landing, streaming=True, maxFilesPerTrigger=1), watchlist, *args)
    cols, got = spark_rows(SQ.read_ticks(spark, f"{out}/ticks"))
    _, want = spark_rows(PQ.quotes_to_tick_log(spark, base).select(*cols))
    assert got == want


def test_window_state_upsert_equals_one_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(base, "summary_log.parquet"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(landing, split_by(table, "record_ts", 4))
    SS.upsert_window_state(spark, _log_stream(spark, landing), f"{out}/state", f"{out}/ckpt")
    cols, got = spark_rows(SS.read_window_state(spark, f"{out}/state"))
    _, want = spark_rows(PS.latest_window_state(spark, base).select(*cols))
    assert got == want


@pytest.mark.parametrize("in_order", [True, False])
def test_feed_stream_equals_batch_feed(spark, data_root, tmp_path, in_order):
    from pyspark.sql import functions as F

    base = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(base, "summary_log.parquet"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    pieces = split_by(table, "log_offset", 3)
    land(landing, pieces if in_order else pieces[::-1])
    landed = read_log(spark, os.path.join(base, "summary_log.parquet"))
    ends = landed.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("end_offset"))
    commits = read_reader_commits(spark, os.path.join(base, "reader_commits.parquet"))
    SS.summary_log_to_feed(
        spark, _log_stream(spark, landing), commits, ends, "ops-console", f"{out}/feed", f"{out}/commits", f"{out}/ckpt"
    )
    feed = SS.read_feed(spark, f"{out}/feed")
    cols, got = spark_rows(feed.drop("message"))
    _, want = spark_rows(PS.summary_log_to_feed_batch(spark, base).select(*cols))
    assert got == want
    assert feed.filter(~F.col("message").rlike('"windowStart":"[0-9]{4}-[0-9]{2}-[0-9]{2}T')).count() == 0


def test_coalesced_stream_keeps_last_update_of_each_window(spark, data_root, tmp_path, tick_pieces):
    from pyspark.sql import functions as F

    base = os.path.join(data_root, "odd")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(landing, tick_pieces)
    stream = read_log(spark, landing, streaming=True, maxFilesPerTrigger=3)
    ST.tick_stream_to_summary_log(spark, stream, f"{out}/updates", f"{out}/bad", f"{out}/ckpt", coalesce=True)
    updates = ST.read_updates(spark, f"{out}/updates").drop("value")
    changelog = PT.window_changelog(spark, base)
    # Every published row is a changelog row, and the final row of each window is published.
    assert updates.join(changelog, updates.columns, "left_anti").count() == 0
    summary = PT.window_summary(spark, base)
    cols, got = spark_rows(
        updates.groupBy("symbol", "window_start").agg(F.max_by(F.struct(*summary.columns), "tick_count").alias("u")).select("u.*")
    )
    _, want = spark_rows(summary.select(*cols))
    assert got == want


def test_watermark_drops_ticks_behind_the_global_watermark(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    from tickflow.schemas import LOG_ENVELOPE
    from tickflow.streaming import summaries as SS2

    # Ticks made up for the test; each micro-batch is one landed file.
    t0 = datetime(2024, 1, 15, 10, 30)

    def tick(key, sec, offset):
        value = f'{{"symbol":"{key}","price":1.0,"volume":1}}'
        return (key, value, 0, offset, t0 + timedelta(seconds=sec))

    batches = [[tick("A", 10, 0)], [tick("B", 310, 1), tick("A", 20, 2)], [tick("A", 30, 3)], [tick("A", 40, 4)]]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    arrow_schema = pa.schema(
        [("key", pa.string()), ("value", pa.string()), ("log_partition", pa.int32()),
         ("log_offset", pa.int64()), ("record_ts", pa.timestamp("us", tz="UTC"))]
    )
    tables = [
        pa.Table.from_pylist(
            [dict(zip(LOG_ENVELOPE.fieldNames(), r[:4] + (r[4].replace(tzinfo=timezone.utc),))) for r in b], arrow_schema
        )
        for b in batches
    ]
    land(landing, tables)
    SS2.window_summary_watermark(spark, _log_stream(spark, landing), f"{out}/s", f"{out}/ckpt")
    got = {(r.symbol, r.tick_count) for r in SS2.read_watermark_summary(spark, f"{out}/s").collect()}
    # The global watermark trails the batches: A@20 and A@30 still count, A@40 is
    # dropped.  The per-partition stream-time rule would have kept only A@10.
    assert got == {("A", 3), ("B", 1)}


PAYLOAD = '{{"symbol":"{}","price":{},"volume":1}}'


def made_up_log(rows):
    """Landed tick-log rows (key, price, partition, offset, seconds), invented for the test."""
    from datetime import datetime, timedelta, timezone

    start = datetime(2024, 1, 15, 10, 30, tzinfo=timezone.utc)
    schema = pa.schema(
        [("key", pa.string()), ("value", pa.string()), ("log_partition", pa.int32()), ("log_offset", pa.int64()), ("record_ts", pa.timestamp("us", tz="UTC"))]
    )
    names = schema.names
    return pa.Table.from_pylist(
        [dict(zip(names, (key, PAYLOAD.format(key, price), part, offset, start + timedelta(seconds=sec)), strict=True)) for key, price, part, offset, sec in rows], schema
    )


def test_records_landing_behind_are_accounted_for(spark, tmp_path):
    """Offsets 10-19 land first, then 0-9, then copies of some of both: each record ends up in one place."""
    rows = [("A", 10 + i, 0, i, i) for i in range(20)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    args = (f"{out}/updates", f"{out}/bad", f"{out}/ckpt")
    land(landing, [made_up_log(rows[10:])])
    ST.tick_stream_to_summary_log(spark, _log_stream(spark, landing), *args)
    land(landing, [made_up_log(rows[:10]), made_up_log(rows[5:15])], start_index=1)
    ST.tick_stream_to_summary_log(spark, _log_stream(spark, landing), *args)
    outcomes = sorted((r.log_offset, r.outcome) for r in ST.read_outcomes(spark, f"{out}/updates").collect())
    assert outcomes == [(i, "out_of_order" if i < 10 else "published") for i in range(20)]
    assert ST.read_updates(spark, f"{out}/updates").count() == 10
    from tickflow.sources import sinks

    held = sinks.read_table(spark, f"{out}/bad", ST.BAD_RECORD_SCHEMA).collect()
    assert sorted((r.log_offset, r.reason, r.value) for r in held) == [(i, "out_of_order", PAYLOAD.format("A", 10 + i)) for i in range(10)]


def test_only_open_windows_stay_in_state(spark, tmp_path):
    from tickflow.streaming import progress as P

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = [("A", 1, 0, 0, 10), ("B", 2, 1, 0, 10), ("A", 3, 0, 1, 400), ("A", 5, 0, 2, 20), ("A", 4, 0, 3, 410)]
    land(landing, [made_up_log(rows[:2]), made_up_log(rows[2:])])
    ST.tick_stream_to_summary_log(spark, _log_stream(spark, landing), f"{out}/u", f"{out}/bad", f"{out}/ckpt")
    held = P.read_state(spark, f"{out}/u-windows", ST.WINDOW_SCHEMA, 2).collect()
    assert sorted((r.symbol, r.tick_count, r.average_price, r.price_sum) for r in held) == [("A", 2, 3.5, 7.0), ("B", 1, 2.0, 2.0)]


def test_job_goes_on_in_its_work_folder(spark, data_root, tmp_path, tick_pieces):
    """A second run reads only new files and gives the result of one run; a timed trigger publishes each window's last update."""
    from tickflow.plans import streams

    base, once = str(tmp_path / "base"), os.path.join(data_root, "odd")
    land(f"{base}/tick_log.parquet", tick_pieces[:3])
    streams.tick_stream_to_table(spark, base, f"{base}/table")
    streams.tick_stream_to_summary_log(spark, base, f"{base}/summaries", every="1 second", seconds=1)
    land(f"{base}/tick_log.parquet", tick_pieces[3:], start_index=3)
    cols, got = spark_rows(streams.tick_stream_to_table(spark, base, f"{base}/table"))
    assert got == spark_rows(PT.tick_log_to_table(spark, once).select(*cols))[1]
    updates = streams.tick_stream_to_summary_log(spark, base, f"{base}/summaries", every="1 second", seconds=1)
    last = updates.groupBy("symbol", "window_start").agg({"tick_count": "max"}).withColumnRenamed("max(tick_count)", "tick_count")
    summary = PT.window_summary(spark, once)
    cols, got = spark_rows(updates.join(last, ["symbol", "window_start", "tick_count"], "left_semi").select(*summary.columns))
    assert got == spark_rows(summary)[1]


def test_chain_from_quotes_to_feed_with_stops(spark, data_root, tmp_path):
    """Every stage is stopped once between two landings, and the first one writes a batch again."""
    from pyspark.sql import functions as F

    from tickflow.streaming import chain

    base, work, landing = os.path.join(data_root, "odd"), str(tmp_path / "work"), str(tmp_path / "landing")
    watchlist = read_watchlist(spark, os.path.join(base, "watchlist.parquet"))
    responses = lambda: read_quote_responses(spark, landing, streaming=True)
    pieces = split_by(pq.read_table(os.path.join(base, "quote_responses.parquet")), "seq", 4)
    land(landing, pieces[:1])
    chain.quotes_to_ticks(spark, responses(), watchlist, work)
    land(landing, pieces[1:2], start_index=1)
    chain.quotes_to_ticks(spark, responses(), watchlist, work)
    chain.ticks_to_summaries(spark, work)
    for name in ("1", ".1.crc"):  # as if the job had stopped before the batch was committed
        os.remove(f"{work}/checkpoints/quotes/commits/{name}")
    land(landing, pieces[2:3], start_index=2)
    chain.quote_stream_to_feed(spark, responses(), watchlist, work)
    land(landing, [*pieces[3:], pieces[0].slice(0, 30)], start_index=3)
    feed = chain.quote_stream_to_feed(spark, responses(), watchlist, work)

    summary = PQ.quotes_to_window_summary(spark, base)
    windows = feed.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct(*summary.columns), "tick_count").alias("last"), F.count("*").alias("n"), F.count_distinct("tick_count").alias("different")
    )
    assert windows.where("n != last.tick_count or n != different").count() == 0
    assert spark_rows(windows.select("last.*"))[1] == spark_rows(summary)[1]


def test_compaction_keeps_the_window_state(spark, data_root, tmp_path):
    """Also where the last compaction stopped before it was complete."""
    from tickflow.sources import sinks

    base = os.path.join(data_root, "odd")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(landing, split_by(pq.read_table(os.path.join(base, "summary_log.parquet")), "record_ts", 5))
    SS.upsert_window_state(spark, _log_stream(spark, landing), f"{out}/state", f"{out}/ckpt", compact_after=2)
    assert sinks.read_table(spark, f"{out}/state-bases", SS._BASE_SCHEMA).count() == 2
    stored = SS._stored_window_state(spark, f"{out}/state")
    assert {r[0] for r in stored.select(sinks.BATCH_COL).distinct().collect()} == {3, 4}
    sinks.write_batch(stored.limit(3).drop(sinks.BATCH_COL), f"{out}/state-base", 4)
    cols, got = spark_rows(SS.read_window_state(spark, f"{out}/state"))
    assert got == spark_rows(PS.latest_window_state(spark, base).select(*cols))[1]
