-- Findings and affected rows per table and rule across the column, uniqueness and reference checks.
WITH f AS (
  SELECT 'users' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'users' AS table_name, id, 'username' AS column_name, CASE WHEN username IS NULL THEN 'not_null' WHEN length(rtrim(username)) > 50 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'users' AS table_name, id, 'password' AS column_name, CASE WHEN password IS NULL THEN 'not_null' WHEN length(rtrim(password)) > 255 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'users' AS table_name, id, 'full_name' AS column_name, CASE WHEN full_name IS NULL THEN 'not_null' WHEN length(rtrim(full_name)) > 100 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'users' AS table_name, id, 'email' AS column_name, CASE WHEN length(rtrim(email)) > 100 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'users' AS table_name, id, 'phone' AS column_name, CASE WHEN length(rtrim(phone)) > 20 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'users' AS table_name, id, 'role' AS column_name, CASE WHEN role IS NULL THEN 'not_null' WHEN role IS NOT NULL AND lower(rtrim(role)) NOT IN ('admin', 'member') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'users' AS table_name, id, 'is_active' AS column_name, CASE WHEN is_active IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'month_year' AS column_name, CASE WHEN month_year IS NULL THEN 'not_null' WHEN length(rtrim(month_year)) > 7 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'category' AS column_name, CASE WHEN category IS NULL THEN 'not_null' WHEN length(rtrim(category)) > 50 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'description' AS column_name, CASE WHEN description IS NULL THEN 'not_null' WHEN strlen(description) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'amount' AS column_name, CASE WHEN amount IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'paid_by' AS column_name, CASE WHEN length(rtrim(paid_by)) > 100 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'payment_date' AS column_name, CASE WHEN payment_date IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'receipt_number' AS column_name, CASE WHEN length(rtrim(receipt_number)) > 50 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'payment_method' AS column_name, CASE WHEN payment_method IS NOT NULL AND lower(rtrim(payment_method)) NOT IN ('cash', 'bank_transfer', 'gcash', 'paymaya', 'other') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'status' AS column_name, CASE WHEN status IS NOT NULL AND lower(rtrim(status)) NOT IN ('pending', 'paid', 'cancelled', 'reimbursed') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'expenses' AS table_name, id, 'notes' AS column_name, CASE WHEN strlen(notes) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM expenses)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'month_year' AS column_name, CASE WHEN month_year IS NULL THEN 'not_null' WHEN length(rtrim(month_year)) > 7 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'member_id' AS column_name, CASE WHEN member_id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'penalty_type' AS column_name, CASE WHEN penalty_type IS NULL THEN 'not_null' WHEN length(rtrim(penalty_type)) > 50 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'description' AS column_name, CASE WHEN strlen(description) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'amount' AS column_name, CASE WHEN amount IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'status' AS column_name, CASE WHEN status IS NOT NULL AND lower(rtrim(status)) NOT IN ('pending', 'paid', 'waived', 'cancelled') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'due_date' AS column_name, CASE WHEN due_date IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'payment_method' AS column_name, CASE WHEN payment_method IS NOT NULL AND lower(rtrim(payment_method)) NOT IN ('cash', 'bank_transfer', 'gcash', 'paymaya') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'reference_number' AS column_name, CASE WHEN length(rtrim(reference_number)) > 100 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'penalties' AS table_name, id, 'notes' AS column_name, CASE WHEN strlen(notes) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM penalties)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'month_year' AS column_name, CASE WHEN month_year IS NULL THEN 'not_null' WHEN length(rtrim(month_year)) > 7 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'member_id' AS column_name, CASE WHEN member_id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'amount' AS column_name, CASE WHEN amount IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'payment_method' AS column_name, CASE WHEN payment_method IS NOT NULL AND lower(rtrim(payment_method)) NOT IN ('cash', 'bank_transfer', 'gcash', 'paymaya') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'reference_number' AS column_name, CASE WHEN length(rtrim(reference_number)) > 100 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'status' AS column_name, CASE WHEN status IS NOT NULL AND lower(rtrim(status)) NOT IN ('pending', 'paid', 'partial', 'overdue') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, id, 'notes' AS column_name, CASE WHEN strlen(notes) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM monthly_contributions)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'username' AS column_name, CASE WHEN length(rtrim(username)) > 50 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'action' AS column_name, CASE WHEN action IS NULL THEN 'not_null' WHEN length(rtrim(action)) > 100 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'table_name' AS column_name, CASE WHEN length(rtrim(table_name)) > 50 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'old_value' AS column_name, CASE WHEN old_value IS NOT NULL AND NOT coalesce(json_valid(old_value), false) THEN 'json' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'new_value' AS column_name, CASE WHEN new_value IS NOT NULL AND NOT coalesce(json_valid(new_value), false) THEN 'json' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'ip_address' AS column_name, CASE WHEN length(rtrim(ip_address)) > 45 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'user_agent' AS column_name, CASE WHEN strlen(user_agent) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'audit_logs' AS table_name, id, 'description' AS column_name, CASE WHEN strlen(description) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM audit_logs)
  UNION ALL
  SELECT 'system_settings' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM system_settings)
  UNION ALL
  SELECT 'system_settings' AS table_name, id, 'setting_key' AS column_name, CASE WHEN setting_key IS NULL THEN 'not_null' WHEN length(rtrim(setting_key)) > 50 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM system_settings)
  UNION ALL
  SELECT 'system_settings' AS table_name, id, 'setting_value' AS column_name, CASE WHEN strlen(setting_value) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM system_settings)
  UNION ALL
  SELECT 'system_settings' AS table_name, id, 'setting_type' AS column_name, CASE WHEN setting_type IS NOT NULL AND lower(rtrim(setting_type)) NOT IN ('string', 'number', 'boolean', 'json') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM system_settings)
  UNION ALL
  SELECT 'system_settings' AS table_name, id, 'description' AS column_name, CASE WHEN strlen(description) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM system_settings)
  UNION ALL
  SELECT 'notifications' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM notifications)
  UNION ALL
  SELECT 'notifications' AS table_name, id, 'user_id' AS column_name, CASE WHEN user_id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM notifications)
  UNION ALL
  SELECT 'notifications' AS table_name, id, 'title' AS column_name, CASE WHEN title IS NULL THEN 'not_null' WHEN length(rtrim(title)) > 200 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM notifications)
  UNION ALL
  SELECT 'notifications' AS table_name, id, 'message' AS column_name, CASE WHEN message IS NULL THEN 'not_null' WHEN strlen(message) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM notifications)
  UNION ALL
  SELECT 'notifications' AS table_name, id, 'type' AS column_name, CASE WHEN type IS NOT NULL AND lower(rtrim(type)) NOT IN ('info', 'warning', 'error', 'success') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM notifications)
  UNION ALL
  SELECT 'backup_history' AS table_name, id, 'id' AS column_name, CASE WHEN id IS NULL THEN 'not_null' END AS reason FROM (SELECT DISTINCT * FROM backup_history)
  UNION ALL
  SELECT 'backup_history' AS table_name, id, 'filename' AS column_name, CASE WHEN filename IS NULL THEN 'not_null' WHEN length(rtrim(filename)) > 255 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM backup_history)
  UNION ALL
  SELECT 'backup_history' AS table_name, id, 'backup_type' AS column_name, CASE WHEN backup_type IS NOT NULL AND lower(rtrim(backup_type)) NOT IN ('full', 'partial') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM backup_history)
  UNION ALL
  SELECT 'backup_history' AS table_name, id, 'status' AS column_name, CASE WHEN status IS NOT NULL AND lower(rtrim(status)) NOT IN ('success', 'failed', 'pending') THEN 'enum' END AS reason FROM (SELECT DISTINCT * FROM backup_history)
  UNION ALL
  SELECT 'backup_history' AS table_name, id, 'notes' AS column_name, CASE WHEN strlen(notes) > 65535 THEN 'length' END AS reason FROM (SELECT DISTINCT * FROM backup_history)),
u AS (
  SELECT 'users' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM users GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'expenses' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM expenses GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'penalties' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM penalties GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'monthly_contributions' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM monthly_contributions GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'audit_logs' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM audit_logs GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'system_settings' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM system_settings GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'notifications' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM notifications GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'backup_history' AS table_name, 'id' AS key_column, id, count(*) AS copies FROM backup_history GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT DISTINCT 'users', 'username', t.id, g.copies FROM users t JOIN (SELECT lower(strip_accents(rtrim(username))) AS k, count(*) AS copies FROM users WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1) g ON lower(strip_accents(rtrim(t.username))) = g.k
  UNION ALL
  SELECT DISTINCT 'system_settings', 'setting_key', t.id, g.copies FROM system_settings t JOIN (SELECT lower(strip_accents(rtrim(setting_key))) AS k, count(*) AS copies FROM system_settings WHERE setting_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1) g ON lower(strip_accents(rtrim(t.setting_key))) = g.k),
refs AS (
  SELECT DISTINCT 'monthly_contributions' AS table_name, 'member_id' AS column_name, id, member_id AS r FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'monthly_contributions', 'verified_by', id, verified_by FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'penalties', 'member_id', id, member_id FROM penalties
  UNION ALL SELECT DISTINCT 'penalties', 'created_by', id, created_by FROM penalties
  UNION ALL SELECT DISTINCT 'expenses', 'created_by', id, created_by FROM expenses
  UNION ALL SELECT DISTINCT 'notifications', 'user_id', id, user_id FROM notifications
  UNION ALL SELECT DISTINCT 'backup_history', 'created_by', id, created_by FROM backup_history),
     fkf AS (SELECT table_name, column_name, id, r AS missing_id FROM refs
      WHERE r IS NOT NULL AND r NOT IN (SELECT id FROM users)),
     allf AS (SELECT table_name, reason AS rule, id FROM f WHERE reason IS NOT NULL
              UNION ALL SELECT table_name, 'unique', id FROM u
              UNION ALL SELECT table_name, 'foreign_key', id FROM fkf)
SELECT table_name, rule, count(*) AS findings, count(DISTINCT id) AS rows_affected FROM allf GROUP BY table_name, rule
