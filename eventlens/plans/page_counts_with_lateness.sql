-- Page counts where a row counts in a window only if the largest earlier time is at most end + 60 s.
WITH split AS (
  SELECT seq, line, string_split(line, ' ') AS f FROM weblog_lines
), parsed AS (
  SELECT seq, f[1] AS ip, f[2] AS user_id,
         CASE WHEN regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
         f[6] AS method, f[7] AS url
  FROM split WHERE len(f) >= 7
), marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM parsed WHERE ts IS NOT NULL
), pages AS (
  SELECT * FROM marked
  WHERE method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
)
SELECT url, make_timestamp(end_us) AS window_end, count(*)::BIGINT AS cnt
FROM (
  SELECT url, mark, ((epoch_us(ts) // 5000000) + k) * 5000000 AS end_us
  FROM pages, range(1, 121) AS r(k)
) WHERE mark IS NULL OR epoch_us(mark) <= end_us + 60000000
GROUP BY ALL
