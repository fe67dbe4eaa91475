-- Receipts with no same-id payment within 5 s either way.
WITH pays AS (
  SELECT DISTINCT ON (seq) seq, order_id, tx_id, epoch_s FROM order_log
  WHERE tx_id IS NOT NULL AND tx_id <> ''
), recs AS (
  SELECT DISTINCT ON (seq) seq, tx_id, pay_channel, epoch_s FROM receipt_log
)
SELECT r.seq AS receipt_seq, r.tx_id, make_timestamp(r.epoch_s * 1000000) AS receipt_time,
       r.pay_channel
FROM recs r
WHERE NOT EXISTS (
  SELECT 1 FROM pays p WHERE r.tx_id = p.tx_id AND abs(p.epoch_s - r.epoch_s) <= 5)
