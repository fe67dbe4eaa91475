-- Views per item per 1 hour window sliding by 5 minutes; a view at time t
-- lies in the 12 windows whose end e (a multiple of 300 s) has t < e <= t + 3600.
WITH views AS (
  SELECT DISTINCT ON (seq) seq, item_id, epoch_s
  FROM behavior_log WHERE behavior = 'pv'
)
SELECT item_id,
       make_timestamp(((epoch_s // 300) + k) * 300 * 1000000) AS window_end,
       count(*)::BIGINT AS cnt
FROM views, range(1, 13) AS r(k)
GROUP BY ALL
