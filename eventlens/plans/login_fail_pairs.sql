-- A failure directly after another failure of the same user at most 2 s apart.
WITH events AS (SELECT DISTINCT ON (seq) seq, user_id, login_state, epoch_s FROM login_log),
lagged AS (
  SELECT *, lag(login_state) OVER w AS prev_state, lag(epoch_s) OVER w AS prev_s
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, prev_s AS first_fail_time, epoch_s AS last_fail_time,
       'login fail 2 times in 2s' AS warning_msg, seq
FROM lagged
WHERE login_state = 'fail' AND prev_state = 'fail' AND abs(epoch_s - prev_s) <= 2
