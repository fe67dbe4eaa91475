-- Top 3 page URLs per 10 minute window sliding by 5 s, ties by URL.
WITH split AS (
  SELECT seq, line, string_split(line, ' ') AS f FROM weblog_lines
), parsed AS (
  SELECT seq, f[1] AS ip, f[2] AS user_id,
         CASE WHEN regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
         f[6] AS method, f[7] AS url
  FROM split WHERE len(f) >= 7
), pages AS (
  SELECT * FROM parsed
  WHERE ts IS NOT NULL AND method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
), counts AS (
  SELECT url, ((epoch_us(ts) // 5000000) + k) * 5000000 AS end_us, count(*) AS cnt
  FROM pages, range(1, 121) AS r(k) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, url) AS rk FROM counts
)
SELECT make_timestamp(end_us) AS window_end, rk::BIGINT AS rank, url, cnt::BIGINT AS cnt
FROM ranked WHERE rk <= 3
