-- Visitors by their first day of views and every later day they came back.
WITH days AS (
  SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM behavior_log WHERE behavior = 'pv'
), firsts AS (
  SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM days
), groups AS (
  SELECT first_day, day, count(*) AS visitors FROM firsts GROUP BY first_day, day
)
SELECT first_day, g.day, n.visitors AS new_visitors, g.visitors, g.visitors / n.visitors AS retention
FROM groups g JOIN (SELECT first_day, visitors FROM groups WHERE day = first_day) n USING (first_day)
