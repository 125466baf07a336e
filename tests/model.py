"""A plain-Python, one-record-at-a-time model of the tick summarizer.

It follows the rules directly (decode each record, walk each log partition
in offset order, fold each window in arrival order) and serves as the
brute-force answer the Spark jobs are compared with on small tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone
from decimal import ROUND_DOWN, Decimal

KNOWN = ("symbol", "price", "volume", "timestamp")
ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class _Obj(list):
    pass


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text):
    """The (key, value) pairs of a JSON object, or None when text is not one."""
    try:
        v = json.loads(text, object_pairs_hook=_Obj, parse_float=Decimal, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, _Obj) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return is_int(v) or isinstance(v, Decimal)


def to_micros(ts: datetime) -> int:
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def iso_micros(text):
    if not ISO.match(text):
        return None
    t = text.replace(" ", "T")
    m = re.match(r"^(.*?)(\.[0-9]+)?(Z|[+-].*)$", t)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    if zone == "Z":
        zone = "+00:00"
    elif ":" not in zone and len(zone) == 5:
        zone = zone[:3] + ":" + zone[3:]
    elif len(zone) == 3:
        zone = zone + ":00"
    try:
        dt = datetime.fromisoformat(base + zone)
    except ValueError:
        return None
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    return to_micros(dt) + us


def seconds_micros(v):
    d = Decimal(v) * 1_000_000
    return int(d.to_integral_value(rounding=ROUND_DOWN))


def decode_tick(value):
    """(reason, fields) for one tick payload; fields is None for a bad record."""
    if value is None:
        return "null_value", None
    pairs = parse_object(value)
    if pairs is None:
        return "not_json_object", None
    keys = [k for k, _ in pairs]
    if any(k not in KNOWN for k in keys):
        return "unknown_field", None
    if len(set(keys)) != len(keys):
        return "bad_type", None
    d = dict(pairs)
    sym = d.get("symbol")
    if "symbol" in d and sym is not None and not isinstance(sym, str):
        return "bad_type", None
    if "price" in d and not is_num(d["price"]):
        return "bad_type", None
    if "volume" in d and not is_int(d["volume"]):
        return "bad_type", None
    ts = d.get("timestamp")
    quote_us = None
    if ts is not None:
        if is_num(ts):
            quote_us = seconds_micros(ts)
        elif isinstance(ts, str):
            quote_us = iso_micros(ts)
            if quote_us is None:
                return "bad_type", None
        else:
            return "bad_type", None
    price = float(d["price"]) if "price" in d else 0.0
    volume = d.get("volume", 0)
    return None, {"symbol": sym, "price": price, "volume": volume, "quote_us": quote_us}


def half_up_cents(y):
    f = math.floor(y)
    return (f + (1 if y - f >= 0.5 else 0)) / 100.0


def distinct_records(rows):
    """rows: dicts with key, value, log_partition, log_offset, record_us."""
    seen = {}
    for r in rows:
        seen.setdefault((r["log_partition"], r["log_offset"]), r)
    return list(seen.values())


def decode_log(rows):
    good, bad = [], []
    for r in distinct_records(rows):
        reason, f = decode_tick(r["value"])
        if reason is None:
            good.append({**r, **f})
        else:
            bad.append({**r, "reason": reason})
    return good, bad


def mark_late(keyed, size_us=300_000_000, part="log_partition", order="log_offset", time="record_us"):
    """Walk each partition in order; add window bounds, stream time and is_late."""
    out = []
    by_part = {}
    for t in keyed:
        by_part.setdefault(t[part], []).append(t)
    for ticks in by_part.values():
        stream = None
        for t in sorted(ticks, key=lambda x: x[order]):
            stream = t[time] if stream is None else max(stream, t[time])
            ws = t[time] - (t[time] % size_us)
            out.append({**t, "window_start": ws, "window_end": ws + size_us, "stream_time": stream,
                        "is_late": ws + size_us <= stream})
    return out


def fold_windows(ticks, order=("log_offset", "log_partition"), group=("key", "window_start")):
    """Per-tick changelog and final state per group, folding in arrival order."""
    groups = {}
    for t in ticks:
        groups.setdefault(tuple(t[g] for g in group), []).append(t)
    changelog, final = [], {}
    for g, rows in groups.items():
        a, vol = 0.0, 0
        for n, t in enumerate(sorted(rows, key=lambda x: tuple(x[o] for o in order)), 1):
            a = half_up_cents((a * (n - 1) + t["price"]) / n * 100.0)
            vol += t["volume"]
            changelog.append({**t, "average_price": a, "total_volume": vol, "tick_count": n})
        final[g] = (a, vol, n)
    return changelog, final
