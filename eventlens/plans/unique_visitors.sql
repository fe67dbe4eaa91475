-- Distinct viewing users per UTC hour, labelled uv.
SELECT 'uv' AS url, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id)::BIGINT AS cnt
FROM behavior_log WHERE behavior = 'pv' GROUP BY 2
