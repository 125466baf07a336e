"""Fixed schemas of every table and log the jobs read or write.

Schemas are never inferred: a log is read with its envelope schema and a
payload is decoded against the field list below.
"""

from pyspark.sql import types as T

# Envelope of a landed partitioned message log (tick log and summary log).
LOG_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

# One landed answer of the quote service to a request for one symbol.
QUOTE_RESPONSE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

READER_COMMITS = T.StructType(
    [
        T.StructField("reader_id", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# One delivery of a summary-log record to the dashboards.
FEED_DELIVERIES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# A summary-log record of a window that repaired ticks changed, with its typed columns.
REISSUED = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("tick_count", T.LongType()),
        T.StructField("repaired_ticks", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Field names of the JSON tick payload, as producers write them.
TICK_FIELDS = ["symbol", "price", "volume", "timestamp"]

# Field names of the JSON summary payload, as the summarizer writes them.
SUMMARY_FIELDS = ["symbol", "averagePrice", "totalVolume", "count", "windowStart", "windowEnd"]

TICK_COLUMNS = [
    "key",
    "symbol",
    "price",
    "volume",
    "quote_ts",
    "log_partition",
    "log_offset",
    "record_ts",
]

BAD_RECORD_COLUMNS = ["log_partition", "log_offset", "key", "value", "record_ts", "reason"]

LATE_COLUMNS = [
    "key",
    "log_partition",
    "log_offset",
    "record_ts",
    "window_start",
    "window_end",
    "stream_time",
    "is_late",
]

SUMMARY_COLUMNS = [
    "symbol",
    "average_price",
    "total_volume",
    "tick_count",
    "window_start",
    "window_end",
]

CHANGELOG_COLUMNS = SUMMARY_COLUMNS + ["log_partition", "log_offset", "stream_time"]

SUMMARY_TABLE_COLUMNS = [
    "key",
    "symbol",
    "average_price",
    "total_volume",
    "tick_count",
    "window_start",
    "window_end",
    "log_partition",
    "log_offset",
    "record_ts",
]

QUOTE_TICK_COLUMNS = [
    "seq",
    "key",
    "price",
    "volume",
    "quote_ts",
    "record_ts",
    "value",
    "log_partition",
]

FEED_COLUMNS = SUMMARY_COLUMNS + ["log_partition", "log_offset"]
