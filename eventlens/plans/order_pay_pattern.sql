-- Each create with the first later pay of its order: payed within 900 s, else timeout.
WITH events AS (SELECT DISTINCT ON (seq) seq, order_id, event_type, epoch_s FROM order_log),
nexts AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_s END IGNORE NULLS) OVER (
      PARTITION BY order_id ORDER BY epoch_s, seq
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pay
  FROM events
)
SELECT order_id, seq AS create_seq,
       CASE WHEN next_pay IS NOT NULL AND next_pay - epoch_s < 900 THEN 'payed'
            ELSE 'timeout ' || (epoch_s * 1000 + 900000) END AS result_state
FROM nexts WHERE event_type = 'create'
