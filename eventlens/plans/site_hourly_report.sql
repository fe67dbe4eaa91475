-- Hourly figures of all logs, counted one by one and added up.
WITH views AS (SELECT DISTINCT seq, user_id, epoch_s FROM behavior_log WHERE behavior = 'pv'),
lines AS (
  SELECT string_split(line, ' ') AS f FROM weblog_lines
), requests AS (
  SELECT f[6] AS method, f[7] AS url,
         CASE WHEN regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM lines WHERE len(f) >= 7
), clicks AS (
  SELECT epoch_s, row_number() OVER (
    PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS pos
  FROM (SELECT DISTINCT ON (seq) * FROM ad_click_log)
), promotions AS (
  SELECT DISTINCT seq, epoch_ms FROM app_marketing WHERE behavior IS DISTINCT FROM 'UNINSTALL'
), logins AS (
  SELECT *, lag(login_state) OVER w AS prev_state, lag(epoch_s) OVER w AS prev_s
  FROM (SELECT DISTINCT ON (seq) * FROM login_log) WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), orders AS (
  SELECT min(epoch_s) FILTER (event_type = 'create') AS created, min(epoch_s) FILTER (event_type = 'pay') AS paid
  FROM order_log GROUP BY order_id
), figures AS (
  SELECT epoch_s // 3600 AS h, 'page_views' AS name, 1 AS n FROM views
  UNION ALL SELECT epoch_s // 3600, 'visitors', count(DISTINCT user_id) FROM views GROUP BY 1
  UNION ALL SELECT epoch(ts)::BIGINT // 3600, 'page_requests', 1 FROM requests
    WHERE ts IS NOT NULL AND method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
  UNION ALL SELECT epoch_s // 3600, CASE WHEN pos <= 100 THEN 'ad_clicks' ELSE 'blocked_clicks' END, 1 FROM clicks
  UNION ALL SELECT epoch_ms // 3600000, 'promotions', 1 FROM promotions
  UNION ALL SELECT epoch_s // 3600, 'login_warnings', 1 FROM logins
    WHERE login_state = 'fail' AND prev_state = 'fail' AND epoch_s - prev_s <= 2
  UNION ALL SELECT created // 3600, 'orders_created', 1 FROM orders WHERE created IS NOT NULL
  UNION ALL SELECT paid // 3600, 'orders_paid', 1 FROM orders WHERE paid IS NOT NULL
)
SELECT make_timestamp(h * 3600000000) AS hour,
       coalesce(sum(n) FILTER (name = 'page_views'), 0)::BIGINT AS page_views,
       coalesce(sum(n) FILTER (name = 'visitors'), 0)::BIGINT AS visitors,
       coalesce(sum(n) FILTER (name = 'page_requests'), 0)::BIGINT AS page_requests,
       coalesce(sum(n) FILTER (name = 'ad_clicks'), 0)::BIGINT AS ad_clicks,
       coalesce(sum(n) FILTER (name = 'blocked_clicks'), 0)::BIGINT AS blocked_clicks,
       coalesce(sum(n) FILTER (name = 'promotions'), 0)::BIGINT AS promotions,
       coalesce(sum(n) FILTER (name = 'login_warnings'), 0)::BIGINT AS login_warnings,
       coalesce(sum(n) FILTER (name = 'orders_created'), 0)::BIGINT AS orders_created,
       coalesce(sum(n) FILTER (name = 'orders_paid'), 0)::BIGINT AS orders_paid
FROM figures GROUP BY h
