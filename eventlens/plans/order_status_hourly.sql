-- Orders per (UTC hour of create, else of pay, state).
WITH firsts AS (
  SELECT order_id,
         min(CASE WHEN event_type = 'create' THEN epoch_s END) AS c,
         min(CASE WHEN event_type = 'pay' THEN epoch_s END) AS p
  FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id
), states AS (
  SELECT coalesce(c, p) // 3600 AS h,
         CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'payed successfully'
              WHEN c IS NOT NULL AND p IS NOT NULL THEN 'payed but already timeout'
              WHEN p IS NOT NULL THEN 'payed but not found created log'
              ELSE 'timeout' END AS result_state
  FROM firsts
)
SELECT make_timestamp(h * 3600 * 1000000) AS hour, result_state, count(*)::BIGINT AS orders
FROM states GROUP BY ALL
