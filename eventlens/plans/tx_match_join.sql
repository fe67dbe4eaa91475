-- Payment-receipt pairs of a transaction with pay - 3 <= receipt <= pay + 5.
WITH pays AS (
  SELECT DISTINCT ON (seq) seq, order_id, tx_id, epoch_s FROM order_log
  WHERE tx_id IS NOT NULL AND tx_id <> ''
), recs AS (
  SELECT DISTINCT ON (seq) seq, tx_id, pay_channel, epoch_s FROM receipt_log
)
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.order_id, p.tx_id,
       make_timestamp(p.epoch_s * 1000000) AS pay_time,
       make_timestamp(r.epoch_s * 1000000) AS receipt_time, r.pay_channel
FROM pays p JOIN recs r
  ON p.tx_id = r.tx_id AND r.epoch_s BETWEEN p.epoch_s - 3 AND p.epoch_s + 5
