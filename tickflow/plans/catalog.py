"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from tickflow.plans import quotes, streams, summaries, ticks

JOBS = {
    "tick_log_to_table": ticks.publish_tick_table,
    "tick_bad_records": ticks.tick_bad_records,
    "late_tick_filter": ticks.late_tick_filter,
    "window_summary": ticks.window_summary,
    "window_changelog": ticks.window_changelog,
    "coalesce_updates": ticks.coalesce_updates,
    "window_summary_mean": ticks.window_summary_mean,
    "window_summary_with_late": ticks.window_summary_with_late,
    "window_summary_hourly": ticks.window_summary_hourly,
    "window_summary_quote_time": ticks.window_summary_quote_time,
    "window_summary_backfill": ticks.window_summary_backfill,
    "window_vwap": ticks.window_vwap,
    "price_bars": ticks.price_bars,
    "daily_symbol_report": ticks.daily_symbol_report,
    "symbol_correlation": ticks.symbol_correlation,
    "late_tick_report": ticks.late_tick_report,
    "tick_drop_accounting": ticks.tick_drop_accounting,
    "payload_key_mismatch": ticks.payload_key_mismatch,
    "repeated_tick_payloads": ticks.repeated_tick_payloads,
    "tick_log_partition_stats": ticks.tick_log_partition_stats,
    "quote_delay_percentiles": ticks.quote_delay_percentiles,
    "quotes_to_tick_log": quotes.publish_quote_ticks,
    "quote_rejects": quotes.quote_rejects,
    "stale_quote_refetches": quotes.stale_quote_refetches,
    "quotes_to_window_summary": quotes.quotes_to_window_summary,
    "quote_poll_coverage": quotes.quote_poll_coverage,
    "summary_log_to_table": summaries.publish_summary_table,
    "summary_bad_records": summaries.summary_bad_records,
    "latest_window_state": streams.latest_window_state,
    "latest_summary_per_symbol": summaries.latest_summary_per_symbol,
    "summary_replays": summaries.summary_replays,
    "summary_reconciliation": summaries.summary_reconciliation,
    "reader_positions": summaries.reader_positions,
    "reader_lag": summaries.reader_lag,
    "feed_delivery_lag": summaries.feed_delivery_lag,
    "undelivered_updates": summaries.undelivered_updates,
    "dashboard_history": summaries.dashboard_history,
    "summary_log_to_feed": streams.summary_log_to_feed,
    "tick_stream_to_table": streams.tick_stream_to_table,
    "tick_stream_to_summary_log": streams.tick_stream_to_summary_log,
    "quote_stream_to_tick_log": streams.quote_stream_to_tick_log,
    "quote_stream_to_feed": streams.quote_stream_to_feed,
    "window_summary_watermark": streams.window_summary_watermark,
    "price_move_alerts": streams.price_move_alerts,
    "tick_quarantine_replay": streams.tick_quarantine_replay,
    "tick_log_merge": streams.tick_log_merge,
    "tick_log_to_summary_log": streams.tick_log_to_summary_log,
}
