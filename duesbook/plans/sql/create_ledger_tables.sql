-- Declared column count and stored rows of each ledger table.
SELECT 'users' AS table_name, CAST(11 AS INTEGER) AS column_count, count(*) AS row_count FROM users
UNION ALL SELECT 'expenses', 14, count(*) FROM expenses
UNION ALL SELECT 'penalties', 15, count(*) FROM penalties
UNION ALL SELECT 'monthly_contributions', 13, count(*) FROM monthly_contributions
UNION ALL SELECT 'audit_logs', 12, count(*) FROM audit_logs
UNION ALL SELECT 'system_settings', 7, count(*) FROM system_settings
UNION ALL SELECT 'notifications', 8, count(*) FROM notifications
UNION ALL SELECT 'backup_history', 8, count(*) FROM backup_history
