-- Lag statistics over every same-id payment-receipt pair, per receipt channel.
WITH pays AS (
  SELECT DISTINCT ON (seq) seq, order_id, tx_id, epoch_s FROM order_log
  WHERE tx_id IS NOT NULL AND tx_id <> ''
), recs AS (
  SELECT DISTINCT ON (seq) seq, tx_id, pay_channel, epoch_s FROM receipt_log
), pairs AS (
  SELECT r.pay_channel, r.epoch_s - p.epoch_s AS lag FROM pays p JOIN recs r ON p.tx_id = r.tx_id
)
SELECT pay_channel, count(*)::BIGINT AS pairs, min(lag)::BIGINT AS min_lag,
       max(lag)::BIGINT AS max_lag, avg(lag)::DOUBLE AS avg_lag,
       count(*) FILTER (WHERE abs(lag) <= 5)::BIGINT AS within_5s
FROM pairs GROUP BY pay_channel
