-- Payments with no same-id receipt within 5 s either way.
WITH pays AS (
  SELECT DISTINCT ON (seq) seq, order_id, tx_id, epoch_s FROM order_log
  WHERE tx_id IS NOT NULL AND tx_id <> ''
), recs AS (
  SELECT DISTINCT ON (seq) seq, tx_id, pay_channel, epoch_s FROM receipt_log
)
SELECT p.seq AS pay_seq, p.order_id, p.tx_id, make_timestamp(p.epoch_s * 1000000) AS pay_time
FROM pays p
WHERE NOT EXISTS (
  SELECT 1 FROM recs r WHERE r.tx_id = p.tx_id AND abs(p.epoch_s - r.epoch_s) <= 5)
