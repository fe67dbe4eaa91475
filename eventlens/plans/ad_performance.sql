-- Clicks per ad within the fraud cap, and purchases credited to the user's last such click.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS pos
  FROM (SELECT DISTINCT ON (seq) * FROM ad_click_log)
), clicks AS (
  SELECT ad_id, count(*) FILTER (pos <= 100) AS clicks, count(*) FILTER (pos > 100) AS blocked_clicks,
         count(DISTINCT user_id) FILTER (pos <= 100) AS clickers
  FROM ranked GROUP BY ad_id
), events AS (
  SELECT user_id, epoch_s, 0 AS buy, seq, ad_id FROM ranked WHERE pos <= 100
  UNION ALL SELECT DISTINCT user_id, epoch_s, 1, seq, NULL FROM behavior_log WHERE behavior = 'buy'
), credited AS (
  SELECT user_id, buy, last_value(ad_id IGNORE NULLS) OVER (
    PARTITION BY user_id ORDER BY epoch_s, buy, seq ROWS UNBOUNDED PRECEDING) AS ad_id
  FROM events
), bought AS (
  SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited WHERE buy = 1 GROUP BY ad_id
)
SELECT ad_id, clicks, blocked_clicks, clickers, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers,
       CASE WHEN clickers > 0 THEN coalesce(buyers, 0) / clickers ELSE 0 END AS conversion
FROM clicks LEFT JOIN bought USING (ad_id)
