-- Topic records whose CSV payload parses as a behaviour event.
WITH records AS (
  SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM feed_records
), fields AS (
  SELECT *, string_split(payload, ',') AS f FROM records
), decoded AS (
  SELECT *,
    CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN try_cast(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN try_cast(f[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN try_cast(f[3] AS INTEGER) END AS category_id,
    f[4] AS behavior,
    CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN try_cast(f[5] AS BIGINT) END AS epoch_s
  FROM fields
), checked AS (
  SELECT *, len(f) >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
            AND category_id IS NOT NULL AND epoch_s IS NOT NULL AS ok
  FROM decoded
)
SELECT partition_no, msg_offset, user_id, item_id, category_id, behavior,
       make_timestamp(epoch_s * 1000000) AS ts, broker_ts::TIMESTAMP AS broker_ts
FROM checked WHERE ok
