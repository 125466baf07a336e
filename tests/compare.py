"""Row-multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["tick_log", "summary_log", "quote_responses", "watchlist", "reader_commits", "feed_deliveries"]
EPOCH = dt.datetime(1970, 1, 1)


def _norm(v, digits):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        d = v - EPOCH
        return ("ts", (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits) if digits is not None else v
    return v


def spark_rows(df, digits=None):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(base_dir, sql, cols, digits=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def diff(a: Counter, b: Counter, n=5):
    return {"only_spark": list((a - b).items())[:n], "only_reference": list((b - a).items())[:n]}
