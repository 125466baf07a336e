"""Chunked operators give the same rows however small the chunks are."""

import os

import pytest

from compare import diff, duck_rows, spark_rows
from tickflow.operators import decode as D
from tickflow.operators import lateness as L
from tickflow.operators import quotes as Q
from tickflow.operators import readers as R
from tickflow.operators import summarylog as M
from tickflow.plans import quotes as PQ
from tickflow.plans import summaries as PS
from tickflow.plans.reference_sql import (
    LATE_TICK_FILTER_SQL,
    QUOTES_TO_WINDOW_SUMMARY_SQL,
    READER_LAG_SQL,
    STALE_QUOTE_REFETCHES_SQL,
    SUMMARY_REPLAYS_SQL,
)
from tickflow.schemas import LATE_COLUMNS
from tickflow.sources.tables import read_log


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _same(df, base, sql):
    cols, got = spark_rows(df)
    want = duck_rows(base, sql, cols)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("chunk", [7, 500])
def test_stream_time_with_small_chunks(spark, odd_dir, chunk):
    log = read_log(spark, os.path.join(odd_dir, "tick_log.parquet"))
    keyed = D.keyed_ticks(D.decode_tick_log(log, chunk_size=chunk))
    _same(L.mark_late(keyed).select(*LATE_COLUMNS), odd_dir, LATE_TICK_FILTER_SQL)


@pytest.mark.parametrize("chunk", [3, 1000])
def test_previous_quote_with_small_chunks(spark, odd_dir, chunk):
    ticks = PQ.quotes_to_tick_log(spark, odd_dir)
    _same(Q.stale_quote_refetches(ticks, chunk_size=chunk), odd_dir, STALE_QUOTE_REFETCHES_SQL)
    _same(Q.quotes_to_window_summary(ticks, chunk_size=chunk), odd_dir, QUOTES_TO_WINDOW_SUMMARY_SQL)


@pytest.mark.parametrize("chunk", [3, 1000])
def test_reader_lag_with_small_chunks(spark, odd_dir, chunk):
    log = read_log(spark, os.path.join(odd_dir, "summary_log.parquet")).select("log_partition", "log_offset")
    positions = log.dropDuplicates(["log_partition", "log_offset"])
    lag = R.reader_lag(PS.reader_positions(spark, odd_dir), positions, chunk_size=chunk)
    _same(lag, odd_dir, READER_LAG_SQL)


@pytest.mark.parametrize("chunk_micros", [1, 60_000_000])
def test_summary_replays_with_small_chunks(spark, odd_dir, chunk_micros):
    table = PS.summary_log_to_table(spark, odd_dir)
    _same(M.summary_replays(table, chunk_micros=chunk_micros), odd_dir, SUMMARY_REPLAYS_SQL)
