-- Top 10 items per UTC day.
WITH views AS (
  SELECT DISTINCT ON (seq) seq, item_id, epoch_s
  FROM behavior_log WHERE behavior = 'pv'
), counts AS (
  SELECT CAST(make_timestamp((epoch_s // 86400) * 86400 * 1000000) AS DATE) AS day,
         item_id, count(*) AS cnt
  FROM views GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS rk
  FROM counts
)
SELECT day, rk::BIGINT AS rank, item_id, cnt::BIGINT AS cnt FROM ranked WHERE rk <= 10
