-- The five items that most users view directly after an item in the same visit.
WITH events AS (
  SELECT *, epoch_s - lag(epoch_s) OVER w AS pause
  FROM (SELECT DISTINCT ON (seq) * FROM behavior_log) WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), visits AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause >= 1800) OVER (
    PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM events
), steps AS (
  SELECT user_id, item_id, lead(item_id) OVER (PARTITION BY user_id, visit ORDER BY epoch_s, seq) AS next_item_id
  FROM visits WHERE behavior = 'pv'
), users AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM steps
  WHERE next_item_id IS NOT NULL AND next_item_id <> item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) AS rank, next_item_id, users
FROM users QUALIFY rank <= 5
