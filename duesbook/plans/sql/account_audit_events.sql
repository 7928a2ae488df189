-- Audit rows for successful logins and registrations and audited logouts.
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
     rg AS (SELECT request_id, received_at, ip_address, user_agent, password, password_hash,
                   nullif(concat_ws(', ', CASE WHEN (username IS NULL OR regexp_replace(username, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g') IN ('', '0')) THEN 'Field ''username'' is required' END, CASE WHEN (password IS NULL OR regexp_replace(password, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g') IN ('', '0')) THEN 'Field ''password'' is required' END, CASE WHEN (full_name IS NULL OR regexp_replace(full_name, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g') IN ('', '0')) THEN 'Field ''full_name'' is required' END), '') AS miss,
                   replace(replace(replace(replace(replace(regexp_replace(username, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS n_username, replace(replace(replace(replace(replace(regexp_replace(full_name, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS n_full_name,
                   replace(replace(replace(replace(replace(regexp_replace(email, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS n_email, replace(replace(replace(replace(replace(regexp_replace(phone, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS n_phone,
                   row_number() OVER (ORDER BY received_at, request_id) AS ord
            FROM parsed WHERE method = 'POST' AND action = 'register'),
     rf AS (SELECT *, strlen(password) < 6 AS short,
                   translate(n_username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'admin' AS adm,
                   (length(n_username) > 50 OR length(n_full_name) > 100 OR coalesce(length(n_email) > 100, false)
                    OR coalesce(length(n_phone) > 20, false)) AS too_long,
                   lower(strip_accents(rtrim(n_username))) AS k
            FROM rg),
     rt AS (SELECT rf.*, k IN (SELECT lower(strip_accents(rtrim(username))) FROM users) AS taken FROM rf),
     firsts AS (SELECT k, min(ord) AS first_ord FROM rt
                WHERE miss IS NULL AND NOT short AND NOT adm AND NOT taken AND NOT too_long GROUP BY k),
     rm AS (SELECT rt.*, f.first_ord,
                   CASE WHEN miss IS NOT NULL THEN miss
                        WHEN short THEN 'Password must be at least 6 characters'
                        WHEN adm THEN 'Cannot register as admin'
                        WHEN taken OR f.first_ord < ord THEN 'Username already exists'
                        WHEN too_long THEN 'Registration failed. Please try again.'
                        WHEN f.first_ord = ord THEN 'Registration successful! You can now login.'
                        ELSE 'Registration failed. Please try again.' END AS message
            FROM rt LEFT JOIN firsts f ON f.k = rt.k),
     regs AS (SELECT rm.*, message = 'Registration successful! You can now login.' AS success,
                     CASE WHEN message = 'Registration successful! You can now login.'
                          THEN (SELECT coalesce(max(id), 0) FROM users)
                               + row_number() OVER (PARTITION BY message = 'Registration successful! You can now login.' ORDER BY ord) END AS user_id
              FROM rm),
     lo AS (SELECT request_id, user_id, username FROM parsed
            WHERE method = 'POST' AND action = 'logout' AND user_id IS NOT NULL AND user_id <> 0
              AND username IS NOT NULL AND username NOT IN ('', '0')),
     ev AS (SELECT request_id, user_id, username, 'login' AS action, 'User logged in successfully' AS description FROM logins WHERE success
            UNION ALL SELECT request_id, user_id, n_username, 'register', 'New user registered: ' || n_full_name FROM regs WHERE success
            UNION ALL SELECT request_id, user_id, username, 'logout', 'User logged out' FROM lo)
SELECT ev.request_id, ev.user_id, ev.username, ev.action, ev.description,
       CASE WHEN p.ip_address IS NULL OR p.ip_address = '' THEN '127.0.0.1' ELSE p.ip_address END AS ip_address,
       CASE WHEN p.user_agent IS NULL OR p.user_agent = '' THEN 'Unknown' ELSE p.user_agent END AS user_agent,
       p.received_at AS created_at
FROM ev JOIN parsed p ON p.request_id = ev.request_id
