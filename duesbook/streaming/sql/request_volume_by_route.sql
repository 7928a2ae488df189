-- Hourly request counts per route, leaving out requests received over a day after their hour ended.
WITH r AS (SELECT DISTINCT request_id, ts, received_at, method, query_action, body FROM requests),
     p AS (SELECT *, try_cast(body AS JSON) AS j FROM r),
     a AS (SELECT ts, received_at, method,
                  coalesce(CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.action') = 'VARCHAR'
                                THEN json_extract_string(j, '$.action') END, query_action, '') AS action FROM p),
     t AS (SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS w, received_at,
                  CASE WHEN method = 'OPTIONS' THEN 'preflight'
                       WHEN method = 'POST' AND action IN ('login', 'register', 'logout', 'validate') THEN action
                       WHEN method = 'GET' AND action IN ('check', 'users') THEN action
                       WHEN method IN ('POST', 'GET') THEN 'invalid'
                       ELSE 'refused' END AS route FROM a)
SELECT w AS window_start, route, count(*) AS requests
FROM t WHERE received_at <= w + INTERVAL 25 HOUR
GROUP BY w, route
