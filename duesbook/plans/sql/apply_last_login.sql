-- Users with last_login and updated_at moved to their latest successful login.
WITH r AS (SELECT DISTINCT * FROM requests),
     pj AS (SELECT *, try_cast(body AS JSON) AS j FROM r),
     po AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM pj),
     parsed AS (
       SELECT request_id, ts, received_at, method,
              coalesce(CASE WHEN ok AND json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END, query_action, '') AS action,
              CASE WHEN ok AND json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
              CASE WHEN ok AND json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END AS username,
              CASE WHEN ok AND json_type(j, '$.password') = 'VARCHAR' THEN json_extract_string(j, '$.password') END AS password,
              CASE WHEN ok AND json_type(j, '$.confirm_password') = 'VARCHAR' THEN json_extract_string(j, '$.confirm_password') END AS confirm_password,
              CASE WHEN ok AND json_type(j, '$.full_name') = 'VARCHAR' THEN json_extract_string(j, '$.full_name') END AS full_name,
              CASE WHEN ok AND json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END AS email,
              CASE WHEN ok AND json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END AS phone,
              password_hash, password_ok, ip_address, user_agent
       FROM po),
     lg AS (SELECT request_id, received_at, username, password, password_ok, ip_address, user_agent,
                   nullif(concat_ws(', ', CASE WHEN (username IS NULL OR regexp_replace(username, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g') IN ('', '0')) THEN 'Field ''username'' is required' END, CASE WHEN (password IS NULL OR regexp_replace(password, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g') IN ('', '0')) THEN 'Field ''password'' is required' END), '') AS miss FROM parsed WHERE method = 'POST' AND action = 'login'),
     lk AS (SELECT *, CASE WHEN miss IS NULL THEN lower(strip_accents(rtrim(replace(replace(replace(replace(replace(regexp_replace(username, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;')))) END AS k FROM lg),
     acct AS (SELECT u.* FROM users u JOIN (SELECT lower(strip_accents(rtrim(username))) AS k, min(id) AS id FROM users WHERE is_active GROUP BY 1) m ON m.id = u.id),
     la AS (SELECT lk.*, a.id AS a_id, a.username AS a_username, a.full_name AS a_full_name, a.role AS a_role,
                   a.is_active AS a_is_active, a.last_login AS a_last_login,
                   lk.miss IS NULL AND a.id IS NOT NULL AND coalesce(lk.password_ok, false) AS success
            FROM lk LEFT JOIN acct a ON lower(strip_accents(rtrim(a.username))) = lk.k),
     ls AS (SELECT request_id, lag(received_at) OVER (PARTITION BY a_id ORDER BY received_at, request_id) AS prev
            FROM la WHERE success),
     logins AS (
       SELECT la.request_id, la.received_at, la.ip_address, la.user_agent, la.success,
              coalesce(la.miss, CASE WHEN la.success THEN 'Login successful' ELSE 'Invalid username or password' END) AS message,
              CASE WHEN la.success THEN a_id END AS user_id, CASE WHEN la.success THEN a_username END AS username,
              CASE WHEN la.success THEN a_full_name END AS full_name, CASE WHEN la.success THEN a_role END AS role,
              CASE WHEN la.success THEN a_is_active END AS is_active,
              CASE WHEN la.success THEN coalesce(ls.prev, a_last_login) END AS last_login
       FROM la LEFT JOIN ls ON ls.request_id = la.request_id),
     latest AS (SELECT user_id, max(received_at) AS t FROM logins WHERE success GROUP BY user_id)
SELECT u.id, u.username, u.password, u.full_name, u.email, u.phone, u.role, u.is_active, u.created_at,
       coalesce(latest.t, u.updated_at) AS updated_at, coalesce(latest.t, u.last_login) AS last_login
FROM users u LEFT JOIN latest ON latest.user_id = u.id
