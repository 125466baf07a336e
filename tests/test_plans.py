"""Plan checks: the batch summary stays in the JVM, and no step funnels into one partition or one task per log partition."""

import datetime as dt
import os
import re

import pytest

from tickflow import schemas
from tickflow.operators import decode
from tickflow.plans.catalog import JOBS

NOON = dt.datetime(2026, 3, 2, 12, 0)
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["window_summary", "late_tick_filter", "coalesce_updates", "summary_replays", "reader_lag"])
def test_no_single_partition_exchange(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "odd")))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["window_summary", "late_tick_filter", "window_summary_quote_time", "quotes_to_window_summary"])
def test_batch_summaries_run_without_python(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "odd")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(JOBS["reader_lag"](spark, os.path.join(data_root, "odd")))
    read_schemas = re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)
    assert read_schemas
    assert all("value" not in r for r in read_schemas)


@pytest.mark.parametrize("name", ["price_move_alerts", "tick_stream_to_summary_log"])
def test_no_task_reads_a_whole_log_partition(spark, tmp_path, monkeypatch, name):
    # ticks made up for this test
    rows = [("A", f'{{"price": {100 + 5 * i}}}', i % 2, i, NOON) for i in range(6)]
    spark.createDataFrame(rows, schemas.LOG_ENVELOPE).write.parquet(str(tmp_path / "tick_log.parquet"))
    spark.createDataFrame([("A", "A Ltd", "X", NOON)], schemas.WATCHLIST).write.parquet(str(tmp_path / "watchlist.parquet"))
    plans, decode_tick_log = [], decode.decode_tick_log

    def noted(log, *args):
        plans.append(_plan(log))
        return decode_tick_log(log, *args)

    monkeypatch.setattr(decode, "decode_tick_log", noted)
    assert JOBS[name](spark, str(tmp_path)).count() > 0
    assert plans and not any(re.search(r"hashpartitioning\(log_partition#\d+, \d+\)", plan) for plan in plans)
