-- Slot of each user id: h = h * 61 + code(c) over its decimal text, masked to 29 bits.
-- Reducing modulo 2^29 at every step gives the same low bits as 64-bit wrapping.
SELECT DISTINCT user_id, list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT), lambda h, c: (h * 61 + c) & 536870911, 0::BIGINT) AS slot
FROM behavior_log
