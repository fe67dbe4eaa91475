-- Order state from its earliest create and earliest pay, with a 900 s limit.
WITH firsts AS (
  SELECT order_id,
         min(CASE WHEN event_type = 'create' THEN epoch_s END) AS c,
         min(CASE WHEN event_type = 'pay' THEN epoch_s END) AS p
  FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id
)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'payed successfully'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'payed but already timeout'
            WHEN p IS NOT NULL THEN 'payed but not found created log'
            ELSE 'timeout' END AS result_state,
       make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time
FROM firsts
