-- Route of every request with the answers to preflight, unknown-action and refused requests.
WITH r AS (SELECT DISTINCT request_id, method, query_action, body FROM requests),
     p AS (SELECT *, try_cast(body AS JSON) AS j FROM r),
     a AS (SELECT request_id, method,
                  coalesce(CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.action') = 'VARCHAR'
                                THEN json_extract_string(j, '$.action') END, query_action, '') AS action FROM p),
     t AS (SELECT request_id,
                  CASE WHEN method = 'OPTIONS' THEN 'preflight'
                       WHEN method = 'POST' AND action IN ('login', 'register', 'logout', 'validate') THEN action
                       WHEN method = 'GET' AND action IN ('check', 'users') THEN action
                       WHEN method IN ('POST', 'GET') THEN 'invalid'
                       ELSE 'refused' END AS route FROM a)
SELECT request_id, route,
       CAST(CASE route WHEN 'preflight' THEN 200 WHEN 'invalid' THEN 400 WHEN 'refused' THEN 405 END AS INTEGER) AS http_status,
       CASE route WHEN 'invalid' THEN 'Invalid action' WHEN 'refused' THEN 'Method not allowed' END AS message
FROM t
