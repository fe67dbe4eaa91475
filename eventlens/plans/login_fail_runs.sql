-- Three directly consecutive failures of a user spanning under 3 s.
WITH events AS (SELECT DISTINCT ON (seq) seq, user_id, login_state, epoch_s FROM login_log),
lagged AS (
  SELECT *, lag(login_state, 1) OVER w AS s1, lag(login_state, 2) OVER w AS s2,
         lag(epoch_s, 2) OVER w AS t2, lag(seq, 2) OVER w AS q2
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, t2 AS first_fail_time, epoch_s AS last_fail_time,
       'login fail for 3 times in ' || (epoch_s - t2 + 1) || 's' AS warning_msg, q2 AS first_seq
FROM lagged
WHERE login_state = 'fail' AND s1 = 'fail' AND s2 = 'fail' AND epoch_s - t2 < 3
