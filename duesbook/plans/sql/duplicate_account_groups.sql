-- Accounts linked through shared email, phone digits or folded username, grouped transitively.
WITH RECURSIVE e AS (
  SELECT id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM users
  WHERE email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
  UNION SELECT id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM users
  WHERE phone IS NOT NULL AND regexp_replace(phone, '[^0-9]', '', 'g') <> ''
  UNION SELECT id, 'u:' || lower(strip_accents(rtrim(username))) FROM users),
pairs AS (SELECT a.id AS x, b.id AS y FROM e a JOIN e b ON a.k = b.k),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y)
SELECT x AS user_id, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach
GROUP BY x HAVING count(DISTINCT y) >= 2
