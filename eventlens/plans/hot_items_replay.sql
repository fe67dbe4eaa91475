-- Hot items under an ascending watermark replayed in seq order: a view counts
-- in a window only if the window ends after every earlier event time.
WITH events AS (
  SELECT DISTINCT ON (seq) seq, behavior, item_id, epoch_s FROM behavior_log
), marked AS (
  SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM events
), counts AS (
  SELECT item_id, ((epoch_s // 300) + k) * 300 AS end_s, count(*) AS cnt
  FROM marked, range(1, 13) AS r(k)
  WHERE behavior = 'pv' AND (mark IS NULL OR ((epoch_s // 300) + k) * 300 > mark)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rk
  FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, rk::BIGINT AS rank,
       item_id, cnt::BIGINT AS cnt
FROM ranked WHERE rk <= 5
