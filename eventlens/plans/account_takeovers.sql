-- Successful logins directly after two close failures.
WITH logins AS (
  SELECT *, row_number() OVER w AS pos, lag(login_state) OVER w AS s1, lag(login_state, 2) OVER w AS s2,
         lag(epoch_s) OVER w - lag(epoch_s, 2) OVER w AS apart, lead(epoch_s) OVER w AS next_s
  FROM (SELECT DISTINCT ON (seq) * FROM login_log) WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), placed AS (
  SELECT *, coalesce(max(CASE WHEN login_state IS DISTINCT FROM 'fail' THEN pos END) OVER (
    PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS other
  FROM logins
), buys AS (SELECT DISTINCT seq, user_id, epoch_s FROM behavior_log WHERE behavior = 'buy')
SELECT seq, user_id, make_timestamp(epoch_s * 1000000) AS login_time, ip, pos - 1 - other AS fails,
       CASE WHEN ip IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM logins e WHERE e.user_id = p.user_id AND e.login_state = 'success' AND e.ip = p.ip AND e.pos < p.pos
       ) END AS new_ip,
       (SELECT count(*) FROM buys b WHERE b.user_id = p.user_id AND b.epoch_s >= p.epoch_s
          AND (p.next_s IS NULL OR b.epoch_s < p.next_s)) AS purchases
FROM placed p WHERE login_state = 'success' AND s1 = 'fail' AND s2 = 'fail' AND apart <= 2
