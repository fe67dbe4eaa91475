-- Passed clicks per province per 1 hour window sliding by 5 minutes.
WITH clicks AS (SELECT DISTINCT ON (seq) * FROM ad_click_log),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS pos
  FROM clicks
), spread AS (
  SELECT province, ((epoch_s // 300) + k) * 300 AS end_s
  FROM ranked, range(1, 13) AS r(k) WHERE pos <= 100
)
SELECT province, make_timestamp(end_s * 1000000) AS window_end,
       strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end_text,
       count(*)::BIGINT AS cnt
FROM spread GROUP BY ALL
