"""tickflow: market-tick summaries on Apache Spark.

Raw quote responses and keyed JSON logs become typed ticks, per-symbol
5-minute tumbling-window summaries (tick count, total volume and a
cent-rounded running average price), late-data accounting, an update
changelog, a current-state table and a dashboard feed.  Every job is a
DataFrame plan; batch replay and Structured Streaming give the same rows.
"""

__version__ = "0.1.0"
