-- Account fields that differ between a logged edit's result and the next logged edit's start, or the account itself.
WITH logged AS (
  SELECT record_id AS user_id, id, json_valid(old_value) AS old_ok, json_valid(new_value) AS new_ok, old_value, new_value
  FROM audit_logs WHERE action = 'UPDATE' AND table_name = 'users' AND record_id IS NOT NULL),
fields AS (
  SELECT user_id, id, f AS field,
         CASE WHEN old_ok THEN json_extract_string(old_value, '$.' || f) END AS old,
         CASE WHEN new_ok THEN json_extract_string(new_value, '$.' || f) END AS new
  FROM logged, (SELECT unnest(['username', 'role', 'is_active']) AS f)),
canonical AS (
  SELECT user_id, id, field,
         CASE WHEN field <> 'is_active' THEN old WHEN old IN ('1', 'true') THEN '1' WHEN old IN ('0', 'false') THEN '0' END AS old,
         CASE WHEN field <> 'is_active' THEN new WHEN new IN ('1', 'true') THEN '1' WHEN new IN ('0', 'false') THEN '0' END AS new
  FROM fields),
steps AS (
  SELECT *, lead(id) OVER w AS before_id, lead(old) OVER w AS next_old FROM canonical
  WINDOW w AS (PARTITION BY user_id, field ORDER BY id)),
compared AS (
  SELECT s.user_id, s.id AS after_id, s.before_id, s.field, s.new AS expected,
         CASE WHEN s.before_id IS NOT NULL THEN s.next_old WHEN s.field = 'username' THEN u.username
              WHEN s.field = 'role' THEN u.role ELSE CAST(CAST(u.is_active AS INT) AS VARCHAR) END AS found
  FROM steps s LEFT JOIN users u ON u.id = s.user_id WHERE s.before_id IS NOT NULL OR u.id IS NOT NULL)
SELECT user_id, after_id, before_id, field, expected, found FROM compared
WHERE CASE WHEN field = 'username' THEN lower(strip_accents(rtrim(expected))) ELSE lower(rtrim(expected)) END
      IS DISTINCT FROM CASE WHEN field = 'username' THEN lower(strip_accents(rtrim(found))) ELSE lower(rtrim(found)) END
