-- Lines that fail to parse: too few fields, else a bad time.
WITH split AS (
  SELECT seq, line, string_split(line, ' ') AS f FROM weblog_lines
), parsed AS (
  SELECT seq, f[1] AS ip, f[2] AS user_id,
         CASE WHEN regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
         f[6] AS method, f[7] AS url
  FROM split WHERE len(f) >= 7
)
SELECT s.seq, s.line, CASE WHEN len(s.f) < 7 THEN 'fields' ELSE 'time' END AS reason
FROM split s LEFT JOIN parsed p ON p.seq = s.seq AND p.ts IS NOT NULL
WHERE p.seq IS NULL
