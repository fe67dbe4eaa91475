-- Distinct hashed slots among the views of each UTC hour, labelled uv.
SELECT 'uv' AS url, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT), lambda h, c: (h * 61 + c) & 536870911, 0::BIGINT))::BIGINT AS cnt
FROM behavior_log WHERE behavior = 'pv' GROUP BY 2
