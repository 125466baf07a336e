"""The tick-log jobs against the one-record-at-a-time model, on whole tables."""

import os

import pyarrow.parquet as pq
import pytest

import model
from tickflow.plans import ticks as P


def _micros(col):
    return col.cast("int64").tolist()


def load_log(base):
    t = pq.read_table(os.path.join(base, "tick_log.parquet"))
    d = t.to_pydict()
    rec = t.column("record_ts").cast("int64").to_pylist()
    return [
        {"key": k, "value": v, "log_partition": p, "log_offset": o, "record_us": r}
        for k, v, p, o, r in zip(d["key"], d["value"], d["log_partition"], d["log_offset"], rec)
    ]


def rows_of(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(r[c] for c in cols))
    return out


def us(ts):
    if ts is None:
        return None
    return model.to_micros(ts.replace(tzinfo=model.timezone.utc)) if ts.tzinfo is None else model.to_micros(ts)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    good, bad = model.decode_log(load_log(base))
    keyed = [t for t in good if t["key"] is not None]
    marked = model.mark_late(keyed)
    accepted = [t for t in marked if not t["is_late"]]
    changelog, final = model.fold_windows(accepted)
    return base, good, bad, marked, changelog, final


def test_decode_matches_model(spark, case):
    base, good, bad, *_ = case
    got = rows_of(P.tick_log_to_table(spark, base), ["log_partition", "log_offset", "key", "symbol", "price", "volume", "quote_ts"])
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5], us(r[6])) for r in got}
    want = {(t["log_partition"], t["log_offset"]): (t["key"], t["symbol"], t["price"], t["volume"], t["quote_us"]) for t in good}
    assert got == want
    got_bad = {(r[0], r[1]): r[2] for r in rows_of(P.tick_bad_records(spark, base), ["log_partition", "log_offset", "reason"])}
    want_bad = {(t["log_partition"], t["log_offset"]): t["reason"] for t in bad}
    assert got_bad == want_bad


def test_late_filter_matches_model(spark, case):
    base, _, _, marked, *_ = case
    df = P.late_tick_filter(spark, base)
    got = {(r[0], r[1]): (us(r[2]), us(r[3]), r[4]) for r in rows_of(df, ["log_partition", "log_offset", "window_start", "stream_time", "is_late"])}
    want = {(t["log_partition"], t["log_offset"]): (t["window_start"], t["stream_time"], t["is_late"]) for t in marked}
    assert got == want


def test_window_summary_matches_model(spark, case):
    base, *_, final = case
    got = rows_of(P.window_summary(spark, base), ["symbol", "window_start", "average_price", "total_volume", "tick_count"])
    got = {(r[0], us(r[1])): (r[2], r[3], r[4]) for r in got}
    assert got == final


def test_changelog_matches_model(spark, case):
    base, *_, changelog, _ = case
    df = P.window_changelog(spark, base)
    got = {(r[0], r[1]): (r[2], r[3], r[4], us(r[5])) for r in rows_of(df, ["log_partition", "log_offset", "average_price", "total_volume", "tick_count", "stream_time"])}
    want = {(t["log_partition"], t["log_offset"]): (t["average_price"], t["total_volume"], t["tick_count"], t["stream_time"]) for t in changelog}
    assert got == want


def test_fail_mode_stops_on_a_bad_record(spark, data_root):
    from tickflow.operators.decode import tick_log_to_table
    from tickflow.sources.tables import read_log

    log = read_log(spark, os.path.join(data_root, "odd", "tick_log.parquet"))
    with pytest.raises(Exception, match="bad tick record"):
        tick_log_to_table(log, on_error="fail").count()
    good = tick_log_to_table(log).select("log_partition", "log_offset")
    clean = log.join(good, ["log_partition", "log_offset"], "left_semi")
    assert tick_log_to_table(clean, on_error="fail").count() == good.count()
