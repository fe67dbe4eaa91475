-- Per (user, ad, UTC+8 day) over 100 clicks: clicks, blocked and the 101st click time.
WITH clicks AS (SELECT DISTINCT ON (seq) * FROM ad_click_log),
ranked AS (
  SELECT *, (epoch_s + 28800) // 86400 AS d, row_number() OVER (
    PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS pos
  FROM clicks
)
SELECT user_id, ad_id, CAST(make_timestamp(d * 86400 * 1000000) AS DATE) AS local_day,
       count(*)::BIGINT AS clicks, (count(*) - 100)::BIGINT AS blocked,
       make_timestamp(min(CASE WHEN pos = 101 THEN epoch_s END) * 1000000) AS first_blocked
FROM ranked GROUP BY user_id, ad_id, d HAVING count(*) > 100
