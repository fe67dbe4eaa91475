-- Lags behind the newest earlier arrival, per log, and the delays that cover them.
WITH lines AS (SELECT seq, string_split(line, ' ') AS f FROM weblog_lines),
times AS (
  SELECT DISTINCT 'behavior_log' AS source, seq, epoch_s * 1000 AS ms FROM behavior_log
  UNION ALL SELECT DISTINCT 'ad_click_log', seq, epoch_s * 1000 FROM ad_click_log
  UNION ALL SELECT DISTINCT 'app_marketing', seq, epoch_ms FROM app_marketing
  UNION ALL SELECT DISTINCT 'login_log', seq, epoch_s * 1000 FROM login_log
  UNION ALL SELECT DISTINCT 'order_log', seq, epoch_s * 1000 FROM order_log
  UNION ALL SELECT DISTINCT 'receipt_log', seq, epoch_s * 1000 FROM receipt_log
  UNION ALL SELECT 'weblog_lines', seq, epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) FROM lines
    WHERE len(f) >= 7 AND regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
      AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
), lags AS (
  SELECT source, greatest(coalesce(max(ms) OVER (
    PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0), 0) AS lag
  FROM times
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY lag) AS pos, count(*) OVER (PARTITION BY source) AS events
  FROM lags
)
SELECT source, max(events) AS events, count(*) FILTER (lag > 0) AS behind,
       min(lag) FILTER (pos * 100 >= events * 99) AS delay_99_ms,
       min(lag) FILTER (pos * 1000 >= events * 999) AS delay_999_ms, max(lag) AS delay_all_ms
FROM ranked GROUP BY source
