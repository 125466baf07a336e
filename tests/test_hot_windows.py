"""Hot windows with outlying prices give the same answers as the model, and only few of their ticks are folded."""

import random
from datetime import datetime, timedelta

import pytest

import model
from tickflow.operators import decode as D
from tickflow.operators import lateness as L
from tickflow.operators import summary as S
from tickflow.schemas import LOG_ENVELOPE

BASE = datetime(2026, 3, 2, 14, 30)


def _log(rows):
    """rows: (key, price, volume, partition, offset, seconds after BASE).

    The ticks are made up for the test: invented keys and prices.
    """
    out = []
    for key, price, vol, part, off, sec in rows:
        value = f'{{"symbol":"{key}","price":{price},"volume":{vol},"timestamp":1772461800}}'
        out.append((key, value, part, off, BASE + timedelta(seconds=sec)))
    return out


def _run(spark, rows, chunk_size):
    df = spark.createDataFrame(_log(rows), LOG_ENVELOPE)
    keyed = D.keyed_ticks(D.decode_tick_log(df, chunk_size))
    marked = L.mark_late(keyed)
    summary = S.window_summary(marked, chunk_size=chunk_size)
    changelog = S.window_changelog(marked, chunk_size=chunk_size)
    return summary, changelog


def _model(rows):
    ticks = [
        {"key": k, "price": float(p), "volume": v, "log_partition": pt, "log_offset": o,
         "record_us": model.to_micros((BASE + timedelta(seconds=s)).replace(tzinfo=model.timezone.utc))}
        for k, p, v, pt, o, s in rows
    ]
    marked = model.mark_late(ticks)
    return model.fold_windows([t for t in marked if not t["is_late"]])


@pytest.mark.parametrize(("chunk_size", "outlier"), [(3, 100.2), (50, 250.0), (50, 1e6), (1 << 20, -3e10)])
def test_hot_window(spark, chunk_size, outlier):
    rng = random.Random(7)
    rows = []
    off = 0
    # One hot window: 3,000 ticks in a 40-cent range with a few outliers, so most ticks leave the average as it is.
    for i in range(3000):
        off += rng.choice([1, 1, 2, 5])
        price = outlier if i in (5, 1500, 2900) else round(100 + rng.uniform(0, 0.4), 2)
        rows.append(("HOT", price, rng.randint(0, 500), 0, off, i * 0.09))
    # Other keys sharing the partition, with disorder and a late tick.
    for i in range(200):
        off += 1
        rows.append((rng.choice(["AAA", "bbb", "CC "]), round(rng.uniform(5, 50), 2), 1, 0, off, rng.uniform(0, 290)))
    off += 1
    rows.append(("AAA", 1.0, 1, 0, off, 10))
    rows.append(("ZZZ", 3.0, 2, 1, 5, 700))
    rows.append(("ZZZ", 9.0, 2, 1, 6, 20))
    changelog_want, final_want = _model(rows)
    summary, changelog = _run(spark, rows, chunk_size)
    got = {(r.symbol, model.to_micros(r.window_start.replace(tzinfo=model.timezone.utc))): (r.average_price, r.total_volume, r.tick_count)
           for r in summary.collect()}
    assert got == final_want
    got_cl = {(r.log_partition, r.log_offset): (r.average_price, r.total_volume, r.tick_count) for r in changelog.collect()}
    want_cl = {(t["log_partition"], t["log_offset"]): (t["average_price"], t["total_volume"], t["tick_count"]) for t in changelog_want}
    assert got_cl == want_cl


def test_few_ticks_of_a_hot_window_are_folded(spark):
    from pyspark.sql import functions as F

    from tickflow.operators.windowfold import rank_in_windows

    price = F.when(F.col("id") == 7, 1e6).when(F.col("id") == 90_000, 9e9).otherwise(100 + F.pmod(F.xxhash64("id"), F.lit(40)) / 100)
    ticks = spark.range(100_000).select(F.col("id").alias("log_offset"), F.lit(1).alias("volume"), price.alias("price"), F.lit("HOT").alias("symbol"))
    assert rank_in_windows(ticks, ["symbol"], ["log_offset"]).where("_folds").count() < 40_000
    calm = ticks.where("log_offset not in (7, 90000)")
    assert rank_in_windows(calm, ["symbol"], ["log_offset"]).where("_folds").count() < 200


def test_fold_cases():
    from tickflow.functions.rounding import running_averages_py

    assert running_averages_py([10, 20, 40]) == [10.0, 15.0, 23.33]
    assert running_averages_py([100.00, 100.01, 100.00])[-1] == 100.01
    assert running_averages_py([100.00, 100.00, 100.01])[-1] == 100.0
    assert running_averages_py([100.0] * 200 + [100.9] * 200)[-1] == 100.0
    assert running_averages_py([1.005]) == [1.0]
    assert running_averages_py([0.125]) == [0.13]
    assert running_averages_py([-0.125]) == [-0.12]
