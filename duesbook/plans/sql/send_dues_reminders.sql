-- New reminders for active accounts that owe overdue dues and have no unread reminder.
WITH owed AS (
  SELECT member_id, sum(amount) AS total
  FROM (SELECT DISTINCT id, member_id, amount FROM monthly_contributions WHERE lower(rtrim(status)) = 'overdue')
  GROUP BY member_id HAVING sum(amount) > 0)
SELECT (SELECT max(id) FROM notifications) + row_number() OVER (ORDER BY u.id) AS id, u.id AS user_id,
       'Dues reminder' AS title,
       'Your dues of ' || CAST(CAST(o.total AS DECIMAL(38, 2)) AS VARCHAR) || ' are overdue. Please settle them soon.' AS message,
       'info' AS type, false AS is_read, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS created_at, CAST(NULL AS TIMESTAMPTZ) AS read_at
FROM users u JOIN owed o ON o.member_id = u.id
WHERE u.is_active AND NOT EXISTS (
  SELECT 1 FROM notifications n
  WHERE n.user_id = u.id AND lower(strip_accents(rtrim(n.title))) = 'dues reminder' AND NOT coalesce(n.is_read, false))
