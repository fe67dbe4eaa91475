-- One typed row per arrival number.
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM (SELECT DISTINCT ON (seq) * FROM behavior_log)
