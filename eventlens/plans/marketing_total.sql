-- Non-uninstall actions per 1 hour window sliding by 5 s, labelled total.
WITH events AS (
  SELECT DISTINCT ON (seq) seq, epoch_ms FROM app_marketing
  WHERE behavior IS DISTINCT FROM 'UNINSTALL'
), spread AS (
  SELECT ((epoch_ms // 5000) + k) * 5000 AS end_ms FROM events, range(1, 721) AS r(k)
)
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(end_ms * 1000) AS window_end,
       strftime(make_timestamp(end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end_text,
       count(*)::BIGINT AS cnt
FROM spread GROUP BY ALL
