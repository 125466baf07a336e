"""Property tests: random small logs give the sequential model's answers."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from tickflow.operators import decode as D
from tickflow.operators import lateness as L
from tickflow.operators import summary as S
from tickflow.schemas import LOG_ENVELOPE

BASE = datetime(2026, 3, 2, 14, 30)

# Generated records are made up for the test: invented keys, prices and times.
record = st.tuples(
    st.sampled_from(["AA", "BB", "aa", "CC ", None]),  # record key
    st.integers(0, 2),  # log partition
    st.integers(-400, 1500),  # record time, seconds after BASE
    st.integers(0, 3000),  # price in cents
    st.integers(0, 10_000),  # volume
    st.sampled_from(["plain", "plain", "plain", "no_volume", "bad", "copy"]),
)


def _rows(records):
    rows, next_offset = [], {}
    for key, part, sec, cents, vol, shape in records:
        off = next_offset.get(part, 0)
        next_offset[part] = off + 1
        price = f"{cents // 100}.{cents % 100:02d}"
        if shape == "no_volume":
            value = f'{{"price":{price}}}'
        elif shape == "bad":
            value = f'{{"price":"{price}"}}'  # a quoted price, made up to be rejected
        else:
            value = f'{{"symbol":"X","price":{price},"volume":{vol}}}'
        row = (key, value, part, off, BASE + timedelta(seconds=sec))
        rows.append(row)
        if shape == "copy":
            rows.append(row)
    return rows


def _model(rows):
    log = [
        {"key": k, "value": v, "log_partition": p, "log_offset": o,
         "record_us": model.to_micros(t.replace(tzinfo=timezone.utc))}
        for k, v, p, o, t in rows
    ]
    good, _ = model.decode_log(log)
    marked = model.mark_late([t for t in good if t["key"] is not None])
    return model.fold_windows([t for t in marked if not t["is_late"]])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(record, min_size=1, max_size=60), chunk=st.sampled_from([1, 2, 5, 1 << 20]))
def test_summary_and_changelog_match_model(spark, records, chunk):
    rows = _rows(records)
    changelog_want, final_want = _model(rows)
    df = spark.createDataFrame(rows, LOG_ENVELOPE)
    marked = L.mark_late(D.keyed_ticks(D.decode_tick_log(df, chunk)))
    got = {
        (r.symbol, model.to_micros(r.window_start.replace(tzinfo=timezone.utc))): (r.average_price, r.total_volume, r.tick_count)
        for r in S.window_summary(marked, chunk_size=chunk).collect()
    }
    assert got == final_want
    got_cl = {
        (r.log_partition, r.log_offset): (r.average_price, r.total_volume, r.tick_count)
        for r in S.window_changelog(marked, chunk_size=chunk).collect()
    }
    want_cl = {(t["log_partition"], t["log_offset"]): (t["average_price"], t["total_volume"], t["tick_count"]) for t in changelog_want}
    assert got_cl == want_cl
