-- References to accounts whose username an account with a lower id has.
WITH m AS (
  SELECT id AS old_id, min(id) OVER (PARTITION BY lower(strip_accents(rtrim(username)))) AS new_id FROM users),
r AS (
  SELECT 'monthly_contributions' AS t, id, 'member_id' AS c, member_id AS ref, true AS stamped FROM monthly_contributions
  UNION ALL SELECT 'monthly_contributions', id, 'verified_by', verified_by, true FROM monthly_contributions
  UNION ALL SELECT 'penalties', id, 'member_id', member_id, true FROM penalties
  UNION ALL SELECT 'penalties', id, 'created_by', created_by, true FROM penalties
  UNION ALL SELECT 'expenses', id, 'created_by', created_by, true FROM expenses
  UNION ALL SELECT 'notifications', id, 'user_id', user_id, false FROM notifications
  UNION ALL SELECT 'backup_history', id, 'created_by', created_by, false FROM backup_history)
SELECT DISTINCT t AS table_name, id, c AS column_name, old_id AS old_user_id, new_id AS new_user_id,
       CASE WHEN stamped THEN TIMESTAMPTZ '2026-02-01 00:00:00+00' END AS updated_at
FROM r JOIN m ON m.old_id = r.ref WHERE old_id > new_id
