-- The first 100 clicks per (user, ad, UTC+8 day) in (epoch_s, seq) order pass.
WITH clicks AS (SELECT DISTINCT ON (seq) * FROM ad_click_log),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS pos
  FROM clicks
)
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts
FROM ranked WHERE pos <= 100
