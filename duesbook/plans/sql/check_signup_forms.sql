-- The sign-up form's checks on registration submissions, first failure reported.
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
     f AS (SELECT request_id, regexp_replace(username, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS u, regexp_replace(full_name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS n, password AS p, confirm_password AS c
           FROM parsed WHERE method = 'POST' AND action = 'register'),
     m AS (SELECT request_id,
                  CASE WHEN u IS NULL OR u = '' OR n IS NULL OR n = '' OR p IS NULL OR p = '' OR c IS NULL OR c = '' THEN 'Please fill all fields'
                       WHEN (length(p) + length(regexp_replace(p, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) < 6 THEN 'Password must be at least 6 characters'
                       WHEN p <> c THEN 'Passwords do not match'
                       WHEN lower(u) = 'admin' THEN 'Cannot register as admin' END AS message
           FROM f)
SELECT request_id, message IS NULL AS passed, message FROM m
