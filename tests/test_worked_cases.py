"""Worked cases of the summarizer's rules on small hand-built logs.

All ticks, keys and quote bodies here are made up for the tests.
`A@10` means a tick keyed A with record time 10 s after 2024-01-15 10:30 UTC.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickflow.operators import decode as D
from tickflow.operators import lateness as L
from tickflow.operators import quotes as Q
from tickflow.operators import summary as S
from tickflow.schemas import LOG_ENVELOPE, QUOTE_RESPONSE, WATCHLIST

T0 = datetime(2024, 1, 15, 10, 30)


def _tick(key, sec, price=1.0, volume=1, part=0, offset=0, payload_symbol="same", quote_ts="1705314600"):
    sym = key if payload_symbol == "same" else payload_symbol
    sym_json = "null" if sym is None else f'"{sym}"'
    value = f'{{"symbol":{sym_json},"price":{price},"volume":{volume},"timestamp":{quote_ts}}}'
    return (key, value, part, offset, T0 + timedelta(seconds=sec))


def _summaries(spark, rows):
    df = spark.createDataFrame(rows, LOG_ENVELOPE)
    marked = L.mark_late(D.keyed_ticks(D.decode_tick_log(df)))
    return {(r.symbol, int((r.window_start - T0).total_seconds())): r for r in S.window_summary(marked).collect()}


def _seq(*ticks):
    """Give ticks increasing offsets in their partitions, in the order listed."""
    out, nxt = [], {}
    for key, value, part, _, ts in ticks:
        out.append((key, value, part, nxt.get(part, 0), ts))
        nxt[part] = nxt.get(part, 0) + 1
    return out


def test_half_open_windows(spark):
    got = _summaries(spark, _seq(_tick("A", 299.999), _tick("A", 300)))
    assert got[("A", 0)].tick_count == 1 and got[("A", 300)].tick_count == 1


def test_another_key_closes_the_window(spark):
    rows = _seq(_tick("A", 10), _tick("B", 310), _tick("A", 20), _tick("A", 30), _tick("A", 40))
    assert _summaries(spark, rows)[("A", 0)].tick_count == 1


def test_partitions_are_independent(spark):
    rows = _seq(_tick("A", 10), _tick("B", 310, part=1), _tick("A", 20), _tick("A", 30), _tick("A", 40))
    assert _summaries(spark, rows)[("A", 0)].tick_count == 4


def test_disorder_inside_an_open_window_folds_in_offset_order(spark):
    got = _summaries(spark, _seq(_tick("A", 200, price=10), _tick("A", 100, price=20)))[("A", 0)]
    assert (got.tick_count, got.average_price) == (2, 15.0)


def test_window_closes_exactly_at_its_end(spark):
    rows = _seq(_tick("A", 10), _tick("B", 300), _tick("A", 299.999))
    assert _summaries(spark, rows)[("A", 0)].tick_count == 1


def test_payload_time_is_ignored(spark):
    got = _summaries(spark, _seq(_tick("A", 10, quote_ts="1")))
    assert ("A", 0) in got


def test_the_record_key_wins(spark):
    got = _summaries(spark, _seq(_tick("A", 10, payload_symbol="B")))
    assert list(got) == [("A", 0)]


def test_null_key_is_dropped_and_moves_nothing(spark):
    got = _summaries(spark, _seq(_tick("A", 10), _tick(None, 310), _tick("A", 20)))
    assert list(got) == [("A", 0)] and got[("A", 0)].tick_count == 2


def test_no_deduplication_of_repeated_payloads(spark):
    t = _tick("A", 10, volume=5)
    got = _summaries(spark, _seq(t, t))[("A", 0)]
    assert (got.tick_count, got.total_volume) == (2, 10)


def test_no_empty_windows(spark):
    got = _summaries(spark, _seq(_tick("A", 10), _tick("A", 910)))
    assert sorted(got) == [("A", 0), ("A", 900)]


def test_changelog_of_three_ticks(spark):
    rows = _seq(_tick("A", 1, 10, 1), _tick("A", 2, 20, 2), _tick("A", 3, 40, 3))
    marked = L.mark_late(D.keyed_ticks(D.decode_tick_log(spark.createDataFrame(rows, LOG_ENVELOPE))))
    got = sorted((r.tick_count, r.average_price, r.total_volume) for r in S.window_changelog(marked).collect())
    assert got == [(1, 10.0, 1), (2, 15.0, 3), (3, 23.33, 6)]


WIRE = [
    ('{"symbol":"AAPL","price":178.45,"volume":5420,"timestamp":"2024-01-15T10:30:00Z"}', None, (178.45, 5420, T0)),
    ('{"timestamp":1705314600.000000000}', None, (0.0, 0, T0)),
    ('{"timestamp":1705314600}', None, (0.0, 0, T0)),
    ("{}", None, (0.0, 0, None)),
    ('{"price": 1, "x": 1}', "unknown_field", None),
    ("{bad", "not_json_object", None),
    (None, "null_value", None),
    ("null", "not_json_object", None),
    ('{"price": "1.5"}', "bad_type", None),
    ('{"volume": 2.5}', "bad_type", None),
    ('{"price": null}', "bad_type", None),
    ('{"price": 1, "price": 2}', "bad_type", None),
    ('{"timestamp": "2024-01-15T10:30:00"}', "bad_type", None),
    ('{"symbol": 7}', "bad_type", None),
    ('[1, 2]', "not_json_object", None),
]


@pytest.mark.parametrize("value,reason,fields", WIRE)
def test_tick_wire_cases(spark, value, reason, fields):
    df = spark.createDataFrame([("K", value, 0, 0, T0)], LOG_ENVELOPE)
    row = D.decode_tick_log(df).collect()[0]
    assert row.reason == reason
    if fields is not None:
        assert (row.price, row.volume, row.quote_ts) == fields


QUOTES = [
    ("AAPL", 200, '{"c": 178.45, "v": 5420, "t": 1705314600, "x": 1}', None, (178.45, 5420, T0)),
    ("AAPL", 200, '{"c": 178.45, "t": 1705314600}', None, (178.45, 0, T0)),
    ("AAPL", 200, "{}", None, (0.0, 0, datetime(1970, 1, 1))),
    ("AAPL", 429, '{"error": "slow down"}', "bad_status", None),
    ("AAPL", None, None, "no_status", None),
    ("AAPL", 200, "   ", "empty_body", None),
    ("AAPL", 200, "{bad", "unreadable_body", None),
    ("AAPL", 200, '{"c": "178.45"}', "unreadable_body", None),
    ("AAPL", 200, '{"v": 1.5}', "unreadable_body", None),
    ("XXA", 200, '{"c": 1}', "not_watched", None),
    ("aapl", 200, '{"c": 1}', "not_watched", None),
    ("AAPL ", 200, '{"c": 1}', "not_watched", None),
]


@pytest.mark.parametrize("symbol,status,body,reason,fields", QUOTES)
def test_quote_cases(spark, symbol, status, body, reason, fields):
    responses = spark.createDataFrame([(1, symbol, T0, status, body)], QUOTE_RESPONSE)
    watchlist = spark.createDataFrame([("AAPL", "Apple", "VNA", T0)], WATCHLIST)
    row = Q.decode_quotes(responses, watchlist).collect()[0]
    assert row.reason == reason
    if fields is not None:
        assert (row.price, row.volume, row.quote_ts) == fields
        tick = Q.quotes_to_ticks(Q.decode_quotes(responses, watchlist)).select(
            F.from_json("value", "symbol string, price double, volume bigint").alias("j")
        ).collect()[0]
        assert (tick.j.symbol, tick.j.price, tick.j.volume) == (symbol, fields[0], fields[1])
