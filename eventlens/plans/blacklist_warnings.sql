-- One warning per click beyond the 100th of its (user, ad, UTC+8 day).
WITH clicks AS (SELECT DISTINCT ON (seq) * FROM ad_click_log),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS pos
  FROM clicks
)
SELECT seq, user_id, ad_id, 'click over 100times.' AS warning_msg FROM ranked WHERE pos > 100
