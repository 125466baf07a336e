"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result from the tables registered as
views under their own names (tick_log, summary_log, quote_responses,
watchlist, reader_commits).  They decode JSON with DuckDB's own JSON
functions and fold windows with list_reduce, so they are an independent
statement of the rules, used to test the Spark jobs on small tables.
Timestamps are returned as naive UTC.
"""

# ISO-8601 date-time with an explicit zone.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# The rounded running-average step over (acc, x, i), for list_reduce.
_STEP = (
    "(floor((acc * (i - 1) + x) / i * 100.0::DOUBLE)"
    " + CASE WHEN (acc * (i - 1) + x) / i * 100.0::DOUBLE - floor((acc * (i - 1) + x) / i * 100.0::DOUBLE) >= 0.5"
    " THEN 1 ELSE 0 END) / 100.0::DOUBLE"
)

_INT = "('UBIGINT', 'BIGINT')"
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _time_us(field: str, j: str = "j") -> str:
    """Micros of a time field given as epoch seconds or ISO-8601 text with zone."""
    t = f"json_type({j}, '$.{field}')"
    return (
        f"CASE WHEN {t} IN {_INT} THEN json_extract({j}, '$.{field}')::BIGINT * 1000000"
        f" WHEN {t} = 'DOUBLE' THEN CAST(trunc(json_extract({j}, '$.{field}')::DOUBLE * 1000000) AS BIGINT)"
        f" WHEN {t} = 'VARCHAR' AND regexp_full_match(json_extract_string({j}, '$.{field}'), '{_ISO}')"
        f" THEN epoch_us(try_cast(json_extract_string({j}, '$.{field}') AS TIMESTAMPTZ)) END"
    )


# Every distinct tick-log record decoded: reason is null for good records.
DECODED_TICKS_CTE = f"""
tl_pos AS (
  SELECT DISTINCT ON (log_partition, log_offset)
         key, value, log_partition, log_offset, epoch_us(record_ts) AS rec_us
  FROM tick_log
),
tl_obj AS (
  SELECT *, coalesce(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AS is_obj
  FROM tl_pos
),
tl_json AS (
  SELECT *, CASE WHEN is_obj THEN value::JSON END AS j FROM tl_obj
),
tl_typed AS (
  SELECT *, json_keys(j) AS ks,
         json_type(j, '$.symbol') AS t_sym, json_type(j, '$.price') AS t_price,
         json_type(j, '$.volume') AS t_vol, json_type(j, '$.timestamp') AS t_ts,
         {_time_us('timestamp')} AS quote_us
  FROM tl_json
),
decoded AS (
  SELECT key, value, log_partition, log_offset, rec_us,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT is_obj THEN 'not_json_object'
              WHEN len(list_filter(ks, lambda x: x NOT IN ('symbol', 'price', 'volume', 'timestamp'))) > 0 THEN 'unknown_field'
              WHEN len(ks) <> len(list_distinct(ks)) THEN 'bad_type'
              WHEN NOT (coalesce(t_sym IN ('VARCHAR', 'NULL'), true)
                        AND coalesce(t_price IN {_NUM}, true)
                        AND coalesce(t_vol IN {_INT}, true)
                        AND (t_ts IS NULL OR t_ts = 'NULL' OR quote_us IS NOT NULL)) THEN 'bad_type'
         END AS reason,
         json_extract_string(j, '$.symbol') AS symbol,
         coalesce(json_extract(j, '$.price')::DOUBLE, 0.0::DOUBLE) AS price,
         coalesce(json_extract(j, '$.volume')::BIGINT, 0::BIGINT) AS volume,
         quote_us
  FROM tl_typed
),
good AS (SELECT * FROM decoded WHERE reason IS NULL),
keyed AS (SELECT * FROM good WHERE key IS NOT NULL)
"""


def _marked_cte(size_us: int) -> str:
    return f"""
marked AS (
  SELECT *, rec_us - (rec_us % {size_us}) AS ws_us,
         max(rec_us) OVER (PARTITION BY log_partition ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st_us
  FROM keyed
),
marked2 AS (SELECT *, ws_us + {size_us} AS we_us, ws_us + {size_us} <= st_us AS is_late FROM marked)
"""


MARKED_CTE = _marked_cte(300_000_000)


def _summary_select(source: str, size_us: int, order: str = "log_offset, log_partition") -> str:
    return f"""
SELECT key AS symbol,
       list_reduce(list(price ORDER BY {order}), lambda acc, x, i: {_STEP}, 0.0::DOUBLE) AS average_price,
       sum(volume)::BIGINT AS total_volume,
       count(*)::BIGINT AS tick_count,
       make_timestamp(ws_us) AS window_start,
       make_timestamp(ws_us + {size_us}) AS window_end
FROM {source}
GROUP BY key, ws_us
"""


TICK_LOG_TO_TABLE_SQL = f"""
WITH {DECODED_TICKS_CTE}
SELECT key, symbol, price, volume, make_timestamp(quote_us) AS quote_ts,
       log_partition, log_offset, make_timestamp(rec_us) AS record_ts
FROM good
"""

TICK_BAD_RECORDS_SQL = f"""
WITH {DECODED_TICKS_CTE}
SELECT log_partition, log_offset, key, value, make_timestamp(rec_us) AS record_ts, reason
FROM decoded WHERE reason IS NOT NULL
"""

LATE_TICK_FILTER_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}
SELECT key, log_partition, log_offset, make_timestamp(rec_us) AS record_ts,
       make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       make_timestamp(st_us) AS stream_time, is_late
FROM marked2
"""

WINDOW_SUMMARY_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}, accepted AS (SELECT * FROM marked2 WHERE NOT is_late)
{_summary_select("accepted", 300_000_000)}
"""

WINDOW_SUMMARY_WITH_LATE_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}
{_summary_select("marked2", 300_000_000)}
"""

WINDOW_SUMMARY_HOURLY_SQL = f"""
WITH {DECODED_TICKS_CTE}, {_marked_cte(3_600_000_000)}, accepted AS (SELECT * FROM marked2 WHERE NOT is_late)
{_summary_select("accepted", 3_600_000_000)}
"""

WINDOW_SUMMARY_BACKFILL_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}, accepted AS (SELECT * FROM marked2 WHERE NOT is_late),
summary AS ({_summary_select("accepted", 300_000_000)})
SELECT * FROM summary
WHERE window_start >= TIMESTAMP '2026-03-02 14:30:00' AND window_start < TIMESTAMP '2026-03-02 21:00:00'
"""

WINDOW_SUMMARY_QUOTE_TIME_SQL = f"""
WITH {DECODED_TICKS_CTE},
qt AS (SELECT *, quote_us - (quote_us % 300000000) AS ws_us FROM keyed WHERE quote_us IS NOT NULL)
{_summary_select("qt", 300_000_000)}
"""

WINDOW_SUMMARY_MEAN_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}, accepted AS (SELECT * FROM marked2 WHERE NOT is_late)
SELECT key AS symbol, round(avg(price), 2) AS average_price, sum(volume)::BIGINT AS total_volume,
       count(*)::BIGINT AS tick_count, make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 300000000) AS window_end
FROM accepted GROUP BY key, ws_us
"""

WINDOW_VWAP_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}, sums AS (
  SELECT key AS symbol, sum(price * volume) AS turnover, sum(volume)::BIGINT AS total_volume,
         make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 300000000) AS window_end
  FROM marked2 WHERE NOT is_late GROUP BY key, ws_us
)
SELECT *, CASE WHEN total_volume != 0 THEN turnover / total_volume END AS vwap FROM sums
"""

_CHANGELOG_CTE = f"""
{DECODED_TICKS_CTE}, {MARKED_CTE},
accepted AS (SELECT * FROM marked2 WHERE NOT is_late),
changelog AS (
  SELECT key AS symbol,
         list_reduce(list(price) OVER w, lambda acc, x, i: {_STEP}, 0.0::DOUBLE) AS average_price,
         (sum(volume) OVER w)::BIGINT AS total_volume,
         (count(*) OVER w)::BIGINT AS tick_count,
         ws_us, we_us, log_partition, log_offset, st_us
  FROM accepted
  WINDOW w AS (PARTITION BY key, ws_us ORDER BY log_offset, log_partition ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

WINDOW_CHANGELOG_SQL = f"""
WITH {_CHANGELOG_CTE}
SELECT symbol, average_price, total_volume, tick_count, make_timestamp(ws_us) AS window_start,
       make_timestamp(we_us) AS window_end, log_partition, log_offset, make_timestamp(st_us) AS stream_time
FROM changelog
"""

COALESCE_UPDATES_SQL = f"""
WITH {_CHANGELOG_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ws_us, st_us - (st_us % 1000000)
                               ORDER BY log_offset DESC, log_partition DESC) AS rn
  FROM changelog
)
SELECT symbol, average_price, total_volume, tick_count, make_timestamp(ws_us) AS window_start,
       make_timestamp(we_us) AS window_end, log_partition, log_offset, make_timestamp(st_us) AS stream_time
FROM ranked WHERE rn = 1
"""

LATE_TICK_REPORT_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}
SELECT key, log_partition,
       count(*) FILTER (WHERE NOT is_late)::BIGINT AS accepted,
       count(*) FILTER (WHERE is_late)::BIGINT AS late,
       max(CASE WHEN is_late THEN (st_us - rec_us) // 1000 END)::BIGINT AS max_lateness_ms
FROM marked2 GROUP BY key, log_partition
"""

TICK_DROP_ACCOUNTING_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE},
r AS (SELECT log_partition, count(*)::BIGINT AS rows FROM tick_log GROUP BY log_partition),
d AS (SELECT log_partition, count(*)::BIGINT AS records,
             count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS bad,
             count(*) FILTER (WHERE reason IS NULL AND key IS NULL)::BIGINT AS null_key
      FROM decoded GROUP BY log_partition),
m AS (SELECT log_partition, count(*) FILTER (WHERE is_late)::BIGINT AS late,
             count(*) FILTER (WHERE NOT is_late)::BIGINT AS accepted
      FROM marked2 GROUP BY log_partition)
SELECT r.log_partition, rows, coalesce(records, 0)::BIGINT AS records, (rows - coalesce(records, 0))::BIGINT AS copies,
       coalesce(bad, 0)::BIGINT AS bad, coalesce(null_key, 0)::BIGINT AS null_key,
       coalesce(late, 0)::BIGINT AS late, coalesce(accepted, 0)::BIGINT AS accepted
FROM r LEFT JOIN d USING (log_partition) LEFT JOIN m USING (log_partition)
"""

PAYLOAD_KEY_MISMATCH_SQL = f"""
WITH {DECODED_TICKS_CTE}
SELECT log_partition, log_offset, key, symbol, make_timestamp(rec_us) AS record_ts
FROM keyed WHERE symbol IS DISTINCT FROM key
"""

REPEATED_TICK_PAYLOADS_SQL = """
WITH pos AS (
  SELECT DISTINCT ON (log_partition, log_offset) key, value, log_partition, log_offset, epoch_us(record_ts) AS rec_us
  FROM tick_log
)
SELECT key, arg_min(log_partition, (log_offset, log_partition)) AS log_partition, count(*)::BIGINT AS records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       ((max(rec_us) - min(rec_us)) // 1000)::BIGINT AS span_ms
FROM pos WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
"""

TICK_LOG_PARTITION_STATS_SQL = """
WITH pos AS (SELECT DISTINCT log_partition, log_offset, key FROM tick_log),
e AS (
  SELECT log_partition, count(*)::BIGINT AS rows, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
         timezone('UTC', min(record_ts)) AS first_record_ts, timezone('UTC', max(record_ts)) AS last_record_ts,
         count(DISTINCT key)::BIGINT AS keys
  FROM tick_log GROUP BY log_partition
),
p AS (SELECT log_partition, count(*)::BIGINT AS records, count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys
      FROM pos GROUP BY log_partition)
SELECT log_partition, rows, records, first_offset, last_offset, first_record_ts, last_record_ts, keys, null_keys
FROM e JOIN p USING (log_partition)
"""

# Distinct quote responses decoded: reason is null when the response yields a tick.
DECODED_QUOTES_CTE = f"""
qr_pos AS (SELECT DISTINCT ON (seq) * FROM quote_responses),
qr_obj AS (
  SELECT *, coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS is_obj
  FROM qr_pos
),
qr_json AS (SELECT *, CASE WHEN is_obj THEN body::JSON END AS j FROM qr_obj),
qr_typed AS (
  SELECT *, json_type(j, '$.c') AS t_c, json_type(j, '$.v') AS t_v, json_type(j, '$.t') AS t_t,
         symbol IN (SELECT symbol FROM watchlist) AS watched
  FROM qr_json
),
quotes AS (
  SELECT seq, symbol, status, fetched_at,
         CASE WHEN NOT coalesce(watched, false) THEN 'not_watched'
              WHEN status IS NULL THEN 'no_status'
              WHEN status <> 200 THEN 'bad_status'
              WHEN body IS NULL OR trim(regexp_replace(body, '\\s', '', 'g')) = '' THEN 'empty_body'
              WHEN NOT (is_obj AND coalesce(t_c IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
                        AND coalesce(t_v IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                        AND coalesce(t_t IN ('UBIGINT', 'BIGINT', 'NULL'), true)) THEN 'unreadable_body'
         END AS reason,
         coalesce(json_extract(j, '$.c')::DOUBLE, 0.0::DOUBLE) AS price,
         coalesce(json_extract(j, '$.v')::BIGINT, 0::BIGINT) AS volume,
         coalesce(json_extract(j, '$.t')::BIGINT, 0::BIGINT) * 1000000 AS quote_us,
         epoch_us(fetched_at) AS rec_us
  FROM qr_typed
),
qticks AS (SELECT seq, symbol AS key, price, volume, quote_us, rec_us FROM quotes WHERE reason IS NULL)
"""

QUOTE_REJECTS_SQL = f"""
WITH {DECODED_QUOTES_CTE}
SELECT seq, symbol, status, timezone('UTC', fetched_at) AS fetched_at, reason FROM quotes WHERE reason IS NOT NULL
"""

STALE_QUOTE_REFETCHES_SQL = f"""
WITH {DECODED_QUOTES_CTE},
prev AS (
  SELECT *, lag(quote_us) OVER w AS p_quote, lag(seq) OVER w AS p_seq, lag(rec_us) OVER w AS p_rec
  FROM qticks WINDOW w AS (PARTITION BY key ORDER BY seq)
)
SELECT seq, key, make_timestamp(quote_us) AS quote_ts, p_seq AS previous_seq,
       CAST(trunc((rec_us - p_rec) / 1000) AS BIGINT) AS gap_ms
FROM prev WHERE quote_us = p_quote
"""

QUOTES_TO_WINDOW_SUMMARY_SQL = f"""
WITH {DECODED_QUOTES_CTE},
m AS (
  SELECT *, rec_us - (rec_us % 300000000) AS ws_us,
         max(rec_us) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st_us
  FROM qticks
),
accepted AS (SELECT * FROM m WHERE ws_us + 300000000 > st_us)
{_summary_select("accepted", 300_000_000, order="seq")}
"""

# Distinct summary-log records decoded: reason is null for readable ones.
QUOTE_POLL_COVERAGE_SQL = f"""
WITH {DECODED_QUOTES_CTE},
days AS (
  SELECT DISTINCT fetched::DATE AS session_date FROM (SELECT make_timestamp(epoch_us(fetched_at)) AS fetched FROM quote_responses)
  WHERE fetched::TIME >= TIME '14:30:00' AND fetched::TIME < TIME '21:00:00'
),
covered AS (
  SELECT key AS symbol, make_timestamp(rec_us)::DATE AS session_date, count(DISTINCT rec_us // 300000000) AS n
  FROM qticks WHERE make_timestamp(rec_us)::TIME >= TIME '14:30:00' AND make_timestamp(rec_us)::TIME < TIME '21:00:00' GROUP BY ALL
)
SELECT symbol, session_date, coalesce(n, 0)::BIGINT AS covered_windows, coalesce(n, 0) / 78.0::DOUBLE AS coverage
FROM (SELECT DISTINCT symbol FROM watchlist) CROSS JOIN days LEFT JOIN covered USING (symbol, session_date)
"""

DECODED_SUMMARIES_CTE = f"""
sl_pos AS (
  SELECT DISTINCT ON (log_partition, log_offset) key, value, log_partition, log_offset, epoch_us(record_ts) AS rec_us
  FROM summary_log
),
sl_obj AS (
  SELECT *, coalesce(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AS is_obj
  FROM sl_pos
),
sl_json AS (SELECT *, CASE WHEN is_obj THEN value::JSON END AS j FROM sl_obj),
sl_typed AS (
  SELECT *, json_type(j, '$.symbol') AS t_sym, json_type(j, '$.averagePrice') AS t_avg,
         json_type(j, '$.totalVolume') AS t_vol, json_type(j, '$.count') AS t_cnt,
         json_type(j, '$.windowStart') AS t_ws, json_type(j, '$.windowEnd') AS t_we,
         {_time_us('windowStart')} AS ws_us, {_time_us('windowEnd')} AS we_us
  FROM sl_json
),
sdecoded AS (
  SELECT key, log_partition, log_offset, rec_us,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT is_obj THEN 'not_json_object'
              WHEN NOT (coalesce(t_sym IN ('VARCHAR', 'NULL'), true)
                        AND coalesce(t_avg IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
                        AND coalesce(t_vol IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                        AND coalesce(t_cnt IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                        AND (t_ws IS NULL OR t_ws = 'NULL' OR ws_us IS NOT NULL)
                        AND (t_we IS NULL OR t_we = 'NULL' OR we_us IS NOT NULL)) THEN 'bad_type'
         END AS reason,
         json_extract_string(j, '$.symbol') AS symbol,
         coalesce(json_extract(j, '$.averagePrice')::DOUBLE, 0.0::DOUBLE) AS average_price,
         coalesce(json_extract(j, '$.totalVolume')::BIGINT, 0::BIGINT) AS total_volume,
         coalesce(json_extract(j, '$.count')::BIGINT, 0::BIGINT) AS tick_count,
         ws_us, we_us
  FROM sl_typed
),
updates AS (SELECT * FROM sdecoded WHERE reason IS NULL),
state AS (
  SELECT symbol, ws_us,
         arg_max(average_price, (tick_count, rec_us, log_partition, log_offset)) AS average_price,
         arg_max(total_volume, (tick_count, rec_us, log_partition, log_offset)) AS total_volume,
         max(tick_count) AS tick_count,
         arg_max(we_us, (tick_count, rec_us, log_partition, log_offset)) AS we_us
  FROM updates WHERE symbol IS NOT NULL AND ws_us IS NOT NULL
  GROUP BY symbol, ws_us
)
"""

SUMMARY_LOG_TO_TABLE_SQL = f"""
WITH {DECODED_SUMMARIES_CTE}
SELECT key, symbol, average_price, total_volume, tick_count, make_timestamp(ws_us) AS window_start,
       make_timestamp(we_us) AS window_end, log_partition, log_offset, make_timestamp(rec_us) AS record_ts
FROM updates
"""

SUMMARY_BAD_RECORDS_SQL = f"""
WITH {DECODED_SUMMARIES_CTE}
SELECT s.log_partition, s.log_offset, s.key, p.value, make_timestamp(s.rec_us) AS record_ts, s.reason
FROM sdecoded s JOIN sl_pos p USING (log_partition, log_offset)
WHERE s.reason IS NOT NULL
"""

LATEST_WINDOW_STATE_SQL = f"""
WITH {DECODED_SUMMARIES_CTE}
SELECT symbol, average_price, total_volume, tick_count, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end
FROM state
"""

LATEST_SUMMARY_PER_SYMBOL_SQL = f"""
WITH {DECODED_SUMMARIES_CTE}
SELECT symbol, arg_max(average_price, ws_us) AS average_price, arg_max(total_volume, ws_us) AS total_volume,
       arg_max(tick_count, ws_us) AS tick_count, make_timestamp(max(ws_us)) AS window_start,
       make_timestamp(arg_max(we_us, ws_us)) AS window_end
FROM state GROUP BY symbol
"""

SUMMARY_REPLAYS_SQL = f"""
WITH {DECODED_SUMMARIES_CTE},
prior AS (
  SELECT *, max(tick_count) OVER (PARTITION BY symbol, ws_us ORDER BY rec_us, log_partition, log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_count
  FROM updates WHERE symbol IS NOT NULL AND ws_us IS NOT NULL
)
SELECT log_partition, log_offset, symbol, make_timestamp(ws_us) AS window_start, tick_count, prior_max_count
FROM prior WHERE tick_count <= prior_max_count
"""

SUMMARY_RECONCILIATION_SQL = f"""
WITH {DECODED_TICKS_CTE}, {MARKED_CTE}, accepted AS (SELECT * FROM marked2 WHERE NOT is_late),
ws AS ({_summary_select("accepted", 300_000_000)}),
{DECODED_SUMMARIES_CTE},
ls AS (SELECT symbol, make_timestamp(ws_us) AS window_start, tick_count, total_volume, average_price FROM state)
SELECT coalesce(ls.symbol, ws.symbol) AS symbol, coalesce(ls.window_start, ws.window_start) AS window_start,
       ls.tick_count AS log_tick_count, ls.total_volume AS log_total_volume, ls.average_price AS log_average_price,
       ws.tick_count AS tick_tick_count, ws.total_volume AS tick_total_volume, ws.average_price AS tick_average_price,
       CASE WHEN ws.symbol IS NULL THEN 'only_log' WHEN ls.symbol IS NULL THEN 'only_ticks'
            WHEN ls.tick_count = ws.tick_count AND ls.total_volume = ws.total_volume AND ls.average_price = ws.average_price
            THEN 'match' ELSE 'differs' END AS status
FROM ls FULL OUTER JOIN ws ON ls.symbol = ws.symbol AND ls.window_start = ws.window_start
"""

READER_POSITIONS_SQL = """
SELECT reader_id, log_partition,
       arg_max(next_offset, (committed_at, next_offset)) AS next_offset,
       timezone('UTC', max(committed_at)) AS committed_at,
       count(*)::BIGINT AS commits
FROM reader_commits GROUP BY reader_id, log_partition
"""

READER_LAG_SQL = f"""
WITH pos AS ({READER_POSITIONS_SQL}),
offs AS (SELECT DISTINCT log_partition, log_offset FROM summary_log),
ends AS (SELECT log_partition, max(log_offset) + 1 AS end_offset FROM offs GROUP BY log_partition)
SELECT p.reader_id, p.log_partition, p.next_offset, e.end_offset,
       (SELECT count(*) FROM offs o WHERE o.log_partition = p.log_partition AND o.log_offset >= p.next_offset)::BIGINT AS lag
FROM pos p LEFT JOIN ends e USING (log_partition)
"""

SUMMARY_LOG_TO_FEED_SQL = f"""
WITH {DECODED_SUMMARIES_CTE},
starts AS (
  SELECT log_partition, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM reader_commits WHERE reader_id = 'ops-console' GROUP BY log_partition
)
SELECT symbol, average_price, total_volume, tick_count, make_timestamp(ws_us) AS window_start,
       make_timestamp(we_us) AS window_end, u.log_partition, u.log_offset
FROM updates u JOIN starts s ON u.log_partition = s.log_partition AND u.log_offset >= s.next_offset
"""

TICK_LOG_MERGE_SQL = """
SELECT DISTINCT ON (log_partition, log_offset) key, value, log_partition, log_offset, timezone('UTC', record_ts) AS record_ts
FROM tick_log
"""

# Reference SQL per job name.
FEED_DELIVERY_LAG_SQL = """
WITH first AS (
  SELECT batch_id, log_partition, log_offset, min(delivered_at) AS delivered_at FROM feed_deliveries GROUP BY ALL
), lags AS (
  SELECT batch_id, log_partition, (epoch_us(delivered_at) - epoch_us(record_ts)) / 1e6::DOUBLE AS lag_s
  FROM first JOIN (SELECT DISTINCT log_partition, log_offset, record_ts FROM summary_log) USING (log_partition, log_offset)
)
SELECT batch_id, log_partition, count(*) AS updates, avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s FROM lags GROUP BY ALL
"""

_PRICED_CTE = f"""
{DECODED_TICKS_CTE}, {MARKED_CTE},
priced AS (SELECT * REPLACE (key AS symbol) FROM marked2 WHERE NOT is_late AND price > 0),
traded AS (
  SELECT symbol, ws_us, arg_min(price, log_offset) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, log_offset) AS close, sum(volume)::BIGINT AS total_volume
  FROM priced GROUP BY symbol, ws_us
),
bar_days AS (SELECT symbol, min(ws_us) AS first_us, max(ws_us) AS last_us FROM traded GROUP BY symbol, ws_us // 86400000000),
bar_slots AS (SELECT symbol, unnest(range(first_us, last_us + 1, 300000000)) AS ws_us FROM bar_days),
bars AS (
  SELECT s.symbol, coalesce(t.open, b.close) AS open, coalesce(t.high, b.close) AS high, coalesce(t.low, b.close) AS low,
         b.close, coalesce(t.total_volume, 0)::BIGINT AS total_volume, s.ws_us, t.symbol IS NULL AS filled
  FROM bar_slots s ASOF JOIN traded b ON s.symbol = b.symbol AND s.ws_us >= b.ws_us
  LEFT JOIN traded t ON t.symbol = s.symbol AND t.ws_us = s.ws_us
)
"""

PRICE_BARS_SQL = f"""
WITH {_PRICED_CTE}
SELECT symbol, open, high, low, close, total_volume, make_timestamp(ws_us) AS window_start,
       make_timestamp(ws_us + 300000000) AS window_end, filled
FROM bars
"""

DAILY_SYMBOL_REPORT_SQL = f"""
WITH {_PRICED_CTE},
daily AS (
  SELECT symbol, make_timestamp(rec_us)::DATE AS trade_date, arg_min(price, log_offset) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, log_offset) AS close, sum(volume)::BIGINT AS total_volume
  FROM priced GROUP BY ALL
),
followed AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close FROM daily)
SELECT f.*, display_name, (close - previous_close) / previous_close * 100 AS change_pct
FROM followed f JOIN (SELECT symbol, max(display_name) AS display_name FROM watchlist GROUP BY symbol) USING (symbol)
"""

SYMBOL_CORRELATION_SQL = f"""
WITH {_PRICED_CTE},
moves AS (
  SELECT symbol, ws_us, close / lag(close) OVER (PARTITION BY symbol, ws_us // 86400000000 ORDER BY ws_us) - 1 AS r
  FROM bars WHERE symbol IN (SELECT symbol FROM watchlist)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS windows,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM moves a JOIN moves b ON a.ws_us = b.ws_us AND a.symbol < b.symbol
WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY ALL
"""

UNDELIVERED_UPDATES_SQL = f"""
WITH {DECODED_SUMMARIES_CTE},
delivered AS (SELECT DISTINCT log_partition, log_offset FROM feed_deliveries)
SELECT log_partition, log_offset, symbol, make_timestamp(ws_us) AS window_start, tick_count, make_timestamp(rec_us) AS record_ts,
       EXISTS (SELECT 1 FROM updates d JOIN delivered USING (log_partition, log_offset)
               WHERE d.symbol = u.symbol AND d.ws_us = u.ws_us AND d.tick_count >= u.tick_count) AS superseded
FROM updates u
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.log_partition = u.log_partition AND d.log_offset = u.log_offset)
  AND log_offset >= (SELECT min(log_offset) FROM delivered d WHERE d.log_partition = u.log_partition)
  AND log_offset <= (SELECT max(log_offset) FROM delivered d WHERE d.log_partition = u.log_partition)
"""

DASHBOARD_HISTORY_SQL = f"""
WITH {DECODED_SUMMARIES_CTE},
shown AS (
  SELECT DISTINCT ON (symbol, delivered_at) delivered_at, u.*
  FROM feed_deliveries JOIN updates u USING (log_partition, log_offset)
  WHERE symbol IS NOT NULL AND ws_us IS NOT NULL
  ORDER BY symbol, delivered_at, log_partition DESC, log_offset DESC
),
compared AS (
  SELECT *, row_number() OVER w > 1 AND lag(average_price) OVER w = average_price AND lag(total_volume) OVER w = total_volume
            AND lag(tick_count) OVER w = tick_count AND lag(ws_us) OVER w = ws_us AND lag(we_us) OVER w IS NOT DISTINCT FROM we_us AS same
  FROM shown WINDOW w AS (PARTITION BY symbol ORDER BY delivered_at)
),
showings AS (SELECT * FROM compared WHERE NOT same)
SELECT symbol, average_price, total_volume, tick_count, make_timestamp(ws_us) AS window_start, make_timestamp(we_us) AS window_end,
       delivered_at AS shown_from, lead(delivered_at) OVER (PARTITION BY symbol ORDER BY delivered_at) AS shown_until,
       EXISTS (SELECT 1 FROM showings e WHERE e.symbol = s.symbol AND e.delivered_at < s.delivered_at
               AND (e.ws_us > s.ws_us OR (e.ws_us = s.ws_us AND e.tick_count > s.tick_count))) AS went_back
FROM showings s
"""

_REPAIRED_CTE = f"""
{DECODED_TICKS_CTE}, {MARKED_CTE},
broken AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM decoded WHERE reason IS NOT NULL AND key IS NOT NULL
),
read_again AS (
  SELECT *, json_type(j, '$.price') AS t_price, json_type(j, '$.volume') AS t_vol,
         json_extract_string(j, '$.price') AS price_text, json_extract_string(j, '$.volume') AS volume_text
  FROM broken WHERE json_type(j) = 'OBJECT'
    AND len(list_filter(json_keys(j), lambda x: x = 'price')) <= 1 AND len(list_filter(json_keys(j), lambda x: x = 'volume')) <= 1
),
mended AS (
  SELECT key, log_partition, log_offset, rec_us, rec_us - rec_us % 300000000 AS ws_us,
         coalesce(price_text::DOUBLE, 0) AS price, trunc(coalesce(volume_text::DECIMAL(38, 6), 0))::BIGINT AS volume
  FROM read_again
  WHERE coalesce(t_price IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR regexp_full_match(price_text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?'), true)
    AND coalesce(t_vol IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR regexp_full_match(volume_text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?'), true)
),
on_time AS (
  SELECT * FROM mended m WHERE ws_us + 300000000 >
    coalesce((SELECT max(rec_us) FROM keyed k WHERE k.log_partition = m.log_partition AND k.log_offset < m.log_offset), 0)
),
together AS (
  SELECT key, ws_us, price, volume, log_offset, log_partition, 0 AS mended FROM marked2 WHERE NOT is_late
  UNION ALL SELECT key, ws_us, price, volume, log_offset, log_partition, 1 FROM on_time
),
touched AS (SELECT key, ws_us, count(*) AS repaired_ticks FROM on_time GROUP BY ALL),
again AS (SELECT * FROM together SEMI JOIN touched USING (key, ws_us))
"""

TICK_QUARANTINE_REPLAY_SQL = f"""
WITH {_REPAIRED_CTE}, summary AS ({_summary_select("again", 300_000_000)})
SELECT s.*, repaired_ticks FROM summary s JOIN touched t ON t.key = s.symbol AND make_timestamp(t.ws_us) = s.window_start
"""

REFERENCE_SQL = {
    "tick_quarantine_replay": TICK_QUARANTINE_REPLAY_SQL,
    "price_bars": PRICE_BARS_SQL,
    "daily_symbol_report": DAILY_SYMBOL_REPORT_SQL,
    "symbol_correlation": SYMBOL_CORRELATION_SQL,
    "undelivered_updates": UNDELIVERED_UPDATES_SQL,
    "dashboard_history": DASHBOARD_HISTORY_SQL,
    "tick_log_to_table": TICK_LOG_TO_TABLE_SQL,
    "tick_bad_records": TICK_BAD_RECORDS_SQL,
    "late_tick_filter": LATE_TICK_FILTER_SQL,
    "window_summary": WINDOW_SUMMARY_SQL,
    "window_changelog": WINDOW_CHANGELOG_SQL,
    "coalesce_updates": COALESCE_UPDATES_SQL,
    "window_summary_mean": WINDOW_SUMMARY_MEAN_SQL,
    "window_summary_with_late": WINDOW_SUMMARY_WITH_LATE_SQL,
    "window_summary_hourly": WINDOW_SUMMARY_HOURLY_SQL,
    "window_summary_quote_time": WINDOW_SUMMARY_QUOTE_TIME_SQL,
    "window_summary_backfill": WINDOW_SUMMARY_BACKFILL_SQL,
    "window_vwap": WINDOW_VWAP_SQL,
    "feed_delivery_lag": FEED_DELIVERY_LAG_SQL,
    "quote_poll_coverage": QUOTE_POLL_COVERAGE_SQL,
    "late_tick_report": LATE_TICK_REPORT_SQL,
    "tick_drop_accounting": TICK_DROP_ACCOUNTING_SQL,
    "payload_key_mismatch": PAYLOAD_KEY_MISMATCH_SQL,
    "repeated_tick_payloads": REPEATED_TICK_PAYLOADS_SQL,
    "tick_log_partition_stats": TICK_LOG_PARTITION_STATS_SQL,
    "quote_rejects": QUOTE_REJECTS_SQL,
    "stale_quote_refetches": STALE_QUOTE_REFETCHES_SQL,
    "quotes_to_window_summary": QUOTES_TO_WINDOW_SUMMARY_SQL,
    "summary_log_to_table": SUMMARY_LOG_TO_TABLE_SQL,
    "summary_bad_records": SUMMARY_BAD_RECORDS_SQL,
    "latest_window_state": LATEST_WINDOW_STATE_SQL,
    "latest_summary_per_symbol": LATEST_SUMMARY_PER_SYMBOL_SQL,
    "summary_replays": SUMMARY_REPLAYS_SQL,
    "summary_reconciliation": SUMMARY_RECONCILIATION_SQL,
    "reader_positions": READER_POSITIONS_SQL,
    "reader_lag": READER_LAG_SQL,
    "summary_log_to_feed": SUMMARY_LOG_TO_FEED_SQL,
    "tick_stream_to_table": TICK_LOG_TO_TABLE_SQL,
    "tick_log_merge": TICK_LOG_MERGE_SQL,
}
