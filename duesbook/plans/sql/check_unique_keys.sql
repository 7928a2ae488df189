-- Rows whose id, or whose username / setting key (case, accent and trailing-space blind), another row shares.
WITH u AS (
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
  SELECT DISTINCT 'system_settings', 'setting_key', t.id, g.copies FROM system_settings t JOIN (SELECT lower(strip_accents(rtrim(setting_key))) AS k, count(*) AS copies FROM system_settings WHERE setting_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1) g ON lower(strip_accents(rtrim(t.setting_key))) = g.k)
SELECT table_name, key_column, id, copies FROM u
