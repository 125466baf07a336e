"""Encoding a record and decoding it again gives the record back."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tickflow.functions import jsoncodec as J
from tickflow.operators import decode as D
from tickflow.operators import summarylog as M
from tickflow.schemas import LOG_ENVELOPE

# Summaries made up for the test, including a null symbol and extreme values.
ROWS = [
    ("AAPL", 178.23, 162540, 30, datetime(2024, 1, 15, 10, 30), datetime(2024, 1, 15, 10, 35)),
    ("brk b", 0.0, 0, 1, datetime(2026, 3, 2, 14, 30), datetime(2026, 3, 2, 14, 35)),
    (None, 123456.78, 9_000_000_000, 2, datetime(1999, 12, 31, 23, 55), datetime(2000, 1, 1, 0, 0)),
]


def _summaries(spark):
    schema = "symbol string, average_price double, total_volume bigint, tick_count bigint, window_start timestamp, window_end timestamp"
    return spark.createDataFrame(ROWS, schema)


def _as_log(df, value):
    return df.select(
        F.col("symbol").alias("key"),
        value.alias("value"),
        F.lit(0).alias("log_partition"),
        F.monotonically_increasing_id().alias("log_offset"),
        F.col("window_end").alias("record_ts"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in LOG_ENVELOPE.fields])


def test_summary_json_round_trips_both_time_encodings(spark):
    df = _summaries(spark)
    cols = ["symbol", "average_price", "total_volume", "tick_count", "window_start", "window_end"]
    want = Counter(tuple(r) for r in df.select(*cols).collect())
    for iso in (False, True):
        value = J.summary_json(*[F.col(c) for c in cols], iso_times=iso)
        decoded = M.summary_table(M.decode_summary_log(_as_log(df, value)))
        got = Counter(tuple(r) for r in decoded.select(*cols).collect())
        assert got == want


def test_tick_json_round_trips(spark):
    rows = [("AAPL", 178.45, 5420, datetime(2024, 1, 15, 10, 30)), ("X", 0.01, 0, datetime(2026, 3, 2, 14, 30, 1))]
    df = spark.createDataFrame(rows, "symbol string, price double, volume bigint, quote_ts timestamp")
    value = J.tick_json(F.col("symbol"), F.col("price"), F.col("volume"), F.col("quote_ts"))
    log = df.select(
        F.col("symbol").alias("key"), value.alias("value"), F.lit(0).alias("log_partition"),
        F.monotonically_increasing_id().alias("log_offset"), F.col("quote_ts").alias("record_ts"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in LOG_ENVELOPE.fields])
    got = sorted(tuple(r) for r in D.tick_log_to_table(log).select("symbol", "price", "volume", "quote_ts").collect())
    assert got == sorted(rows)
