-- Account references naming no account.
WITH refs AS (
  SELECT DISTINCT 'monthly_contributions' AS table_name, 'member_id' AS column_name, id, member_id AS r FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'monthly_contributions', 'verified_by', id, verified_by FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'penalties', 'member_id', id, member_id FROM penalties
  UNION ALL SELECT DISTINCT 'penalties', 'created_by', id, created_by FROM penalties
  UNION ALL SELECT DISTINCT 'expenses', 'created_by', id, created_by FROM expenses
  UNION ALL SELECT DISTINCT 'notifications', 'user_id', id, user_id FROM notifications
  UNION ALL SELECT DISTINCT 'backup_history', 'created_by', id, created_by FROM backup_history)
SELECT table_name, column_name, id, r AS missing_id FROM refs
WHERE r IS NOT NULL AND r NOT IN (SELECT id FROM users)
