-- One warning per (user, ad, UTC+8 day), at its 101st click.
WITH clicks AS (SELECT DISTINCT ON (seq) * FROM ad_click_log),
ranked AS (
  SELECT *, (epoch_s + 28800) // 86400 AS d, row_number() OVER (
    PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS pos
  FROM clicks
)
SELECT seq, user_id, ad_id, CAST(make_timestamp(d * 86400 * 1000000) AS DATE) AS local_day,
       'click over 100times.' AS warning_msg
FROM ranked WHERE pos = 101
