-- Site views per UTC hour, labelled pv.
WITH views AS (
  SELECT DISTINCT ON (seq) seq, epoch_s FROM behavior_log WHERE behavior = 'pv'
)
SELECT 'pv' AS url, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*)::BIGINT AS cnt
FROM views GROUP BY 2
