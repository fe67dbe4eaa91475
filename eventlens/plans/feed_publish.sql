-- One CSV payload per event: fields joined by commas, NULL as an empty field.
SELECT seq,
       coalesce(user_id::VARCHAR, '') || ',' || coalesce(item_id::VARCHAR, '') || ','
       || coalesce(category_id::VARCHAR, '') || ',' || coalesce(behavior, '') || ','
       || coalesce(epoch_s::VARCHAR, '') AS payload
FROM (SELECT DISTINCT ON (seq) * FROM behavior_log)
