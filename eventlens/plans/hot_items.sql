-- Top 5 items per 1 hour window sliding by 5 minutes, ties by item_id.
WITH views AS (
  SELECT DISTINCT ON (seq) seq, item_id, epoch_s
  FROM behavior_log WHERE behavior = 'pv'
), counts AS (
  SELECT item_id, ((epoch_s // 300) + k) * 300 AS end_s, count(*) AS cnt
  FROM views, range(1, 13) AS r(k)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rk
  FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, rk::BIGINT AS rank,
       item_id, cnt::BIGINT AS cnt
FROM ranked WHERE rk <= 5
