"""Price alerts, bars over made-up ticks, and the repair of quarantined ticks."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from landing import land, split_by
from tickflow.operators import prices, readers, repair
from tickflow.plans import streams
from tickflow.plans import ticks as tick_jobs
from tickflow.sources.tables import read_log, read_watchlist
from tickflow.streaming import alerts

NOON = dt.datetime(2026, 3, 2, 12, 0)


def expected_alerts(marked, watched):
    bases, found = {}, set()
    for r in sorted(marked, key=lambda r: r.log_offset):
        if r.is_late or r.price <= 0 or r.key not in watched:
            continue
        base = bases.get(r.key)
        if base is None or abs(r.price - base) >= 0.02 * base:
            if base is not None:
                found.add((r.key, r.log_partition, r.log_offset, base, r.price))
            bases[r.key] = r.price
    return found


def test_alerts_do_not_depend_on_batches_and_restarts(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    pieces = split_by(pq.read_table(os.path.join(base, "tick_log.parquet")), "log_offset", 2)
    pieces.append(pieces[0].slice(0, 40))  # landed again, as copies
    watchlist = read_watchlist(spark, os.path.join(base, "watchlist.parquet"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for first, last in ((0, 1), (1, 3)):
        land(landing, pieces[first:last], start_index=first)
        stream = read_log(spark, landing, streaming=True, maxFilesPerTrigger=1)
        alerts.price_move_alerts(spark, stream, watchlist, f"{out}/prices", f"{out}/checkpoint")
    rows = alerts.read_alerts(spark, f"{out}/prices").collect()
    got = [(r.symbol, r.log_partition, r.log_offset, r.base_price, r.price) for r in rows]
    want = expected_alerts(tick_jobs.marked_ticks(spark, base).collect(), {r.symbol for r in watchlist.collect()})
    assert want and len(got) == len(set(got)) and set(got) == want
    assert all(r.change_pct == (r.price - r.base_price) / r.base_price * 100 for r in rows)


def test_bars_fill_holes_inside_a_day_only(spark):
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    rows = [("A", 5.0, 1, 0), ("A", 7.0, 2, 1), ("A", 0.0, 9, 6), ("A", 6.0, 3, 16), ("A", 8.0, 4, 60 * 24), ("B", -1.0, 1, 0)]
    ticks = [(key, price, size, 0, i, at(m), at(m - m % 5), at(m - m % 5 + 5), False) for i, (key, price, size, m) in enumerate(rows)]
    schema = "key string, price double, volume long, log_partition int, log_offset long, record_ts timestamp, window_start timestamp, window_end timestamp, is_late boolean"
    bars = prices.price_bars(spark.createDataFrame(ticks, schema)).orderBy("window_start").collect()
    assert [(b.open, b.high, b.low, b.close, b.total_volume, b.filled) for b in bars] == [
        (5.0, 7.0, 5.0, 7.0, 3, False),
        (7.0, 7.0, 7.0, 7.0, 0, True),
        (7.0, 7.0, 7.0, 7.0, 0, True),
        (6.0, 6.0, 6.0, 6.0, 3, False),
        (8.0, 8.0, 8.0, 8.0, 4, False),
    ]


@pytest.mark.parametrize(
    ("value", "price", "volume", "reason"),
    [  # broken payloads made up for this test
        ('{"price": "12.5", "volume": "7"}', 12.5, 7, None),
        ('{"price": null, "volume": 7.9, "extra": [1]}', 0.0, 7, None),
        ('{"volume": "-7.9"}', 0.0, -7, None),
        ('{"price": "1e3", "volume": "2e2"}', 1000.0, 200, None),
        ('{"price": " 1", "volume": 7}', None, None, "not_repairable"),
        ('{"price": "1", "price": "1"}', None, None, "not_repairable"),
        ('{"price": true}', None, None, "not_repairable"),
        ('{"price": 1, "volume": "1e40"}', None, None, "not_repairable"),
        ('{"price": 1', None, None, "not_json_object"),
        (None, None, None, "null_value"),
    ],
)
def test_what_can_be_repaired(spark, value, price, volume, reason):
    schema = "log_partition int, log_offset long, key string, value string, record_ts timestamp, reason string"
    row = repair.repair_ticks(spark.createDataFrame([(0, 1, "A", value, NOON, "bad_type")], schema)).first()
    assert row.reason == reason
    if reason is None:
        assert (row.price, row.volume) == (price, volume)


def test_a_second_repair_run_publishes_nothing(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    first = streams.tick_quarantine_replay(spark, base, str(tmp_path)).collect()
    bad = tick_jobs.tick_bad_records(spark, base).count()
    assert bad == sum(spark.read.parquet(str(tmp_path / name)).count() for name in ("ticks", "quarantine"))
    written = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    again = streams.tick_quarantine_replay(spark, base, str(tmp_path)).collect()
    assert first and sorted(map(str, first)) == sorted(map(str, again))
    assert written == sorted(str(p) for p in tmp_path.rglob("*.parquet"))


def test_history_is_the_same_in_any_chunks(spark, data_root):
    at = lambda s: NOON + dt.timedelta(seconds=s)
    update = "symbol string, average_price double, total_volume long, tick_count long, window_start timestamp, window_end timestamp, log_partition int, log_offset long"
    counts = [1, 2, 2, 1, 3]
    updates = spark.createDataFrame([("A", 1.0, 5, n, NOON, at(300), 0, i) for i, n in enumerate(counts)], update)
    deliveries = spark.createDataFrame([(0, i, at(10 * i)) for i in range(5)] * 2, "log_partition int, log_offset long, delivered_at timestamp")
    for seconds in (1, 20, 3600):
        rows = readers.dashboard_history(updates, deliveries, seconds).orderBy("shown_from").collect()
        assert [(r.tick_count, r.shown_from, r.shown_until, r.went_back) for r in rows] == [
            (1, at(0), at(10), False),
            (2, at(10), at(30), False),
            (1, at(30), at(40), True),
            (3, at(40), None, False),
        ]
