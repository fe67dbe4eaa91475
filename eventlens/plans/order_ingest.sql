-- One typed order event per arrival number, empty transaction ids as NULL.
SELECT seq, order_id, event_type, nullif(tx_id, '') AS tx_id, make_timestamp(epoch_s * 1000000) AS ts
FROM (SELECT DISTINCT ON (seq) * FROM order_log)
