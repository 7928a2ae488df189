-- Typed request rows: one per request id, string fields only when the body is a JSON object.
WITH r AS (SELECT DISTINCT * FROM requests),
     p AS (SELECT *, try_cast(body AS JSON) AS j FROM r),
     o AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM p)
SELECT request_id, ts, received_at, method,
       coalesce(CASE WHEN ok AND json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END,
                query_action, '') AS action,
       ok AS body_valid,
       CASE WHEN ok AND json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN ok AND json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END AS username,
       CASE WHEN ok AND json_type(j, '$.password') = 'VARCHAR' THEN json_extract_string(j, '$.password') END AS password,
       CASE WHEN ok AND json_type(j, '$.confirm_password') = 'VARCHAR' THEN json_extract_string(j, '$.confirm_password') END AS confirm_password,
       CASE WHEN ok AND json_type(j, '$.full_name') = 'VARCHAR' THEN json_extract_string(j, '$.full_name') END AS full_name,
       CASE WHEN ok AND json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END AS email,
       CASE WHEN ok AND json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END AS phone,
       password_hash, password_ok, ip_address, user_agent
FROM o
