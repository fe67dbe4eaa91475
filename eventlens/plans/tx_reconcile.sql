-- Matches within 5 s either way, then the unmatched payments and receipts.
WITH pays AS (
  SELECT DISTINCT ON (seq) seq, order_id, tx_id, epoch_s FROM order_log
  WHERE tx_id IS NOT NULL AND tx_id <> ''
), recs AS (
  SELECT DISTINCT ON (seq) seq, tx_id, pay_channel, epoch_s FROM receipt_log
), pairs AS (
  SELECT p.seq AS pay_seq, r.seq AS receipt_seq
  FROM pays p JOIN recs r ON p.tx_id = r.tx_id AND abs(p.epoch_s - r.epoch_s) <= 5
)
SELECT 'matched' AS status, p.tx_id, p.seq AS pay_seq, p.order_id,
       make_timestamp(p.epoch_s * 1000000) AS pay_time, r.seq AS receipt_seq,
       make_timestamp(r.epoch_s * 1000000) AS receipt_time, r.pay_channel
FROM pairs JOIN pays p ON p.seq = pairs.pay_seq JOIN recs r ON r.seq = pairs.receipt_seq
UNION ALL
SELECT 'unmatched_pay', p.tx_id, p.seq, p.order_id, make_timestamp(p.epoch_s * 1000000),
       NULL, NULL, NULL
FROM pays p WHERE p.seq NOT IN (SELECT pay_seq FROM pairs)
UNION ALL
SELECT 'unmatched_receipt', r.tx_id, NULL, NULL, NULL, r.seq,
       make_timestamp(r.epoch_s * 1000000), r.pay_channel
FROM recs r WHERE r.seq NOT IN (SELECT receipt_seq FROM pairs)
