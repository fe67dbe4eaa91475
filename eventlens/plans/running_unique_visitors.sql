-- Views that set a new slot in their hour, in seq order, with the running slot count.
WITH views AS (
  SELECT DISTINCT ON (seq) seq, user_id, epoch_s // 3600 + 1 AS e, list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT), lambda h, c: (h * 61 + c) & 536870911, 0::BIGINT) AS slot
  FROM behavior_log WHERE behavior = 'pv'
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY e, slot ORDER BY seq) AS rn FROM views
)
SELECT make_timestamp(e * 3600 * 1000000) AS window_end, seq, user_id,
       row_number() OVER (PARTITION BY e ORDER BY seq)::BIGINT AS cnt
FROM firsts WHERE rn = 1
