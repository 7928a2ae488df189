-- Rows removed, references cleared and rows left per table when the requested accounts are deleted.
WITH gone AS (SELECT DISTINCT user_id AS id FROM user_deletions WHERE user_id IN (SELECT id FROM users))
SELECT 'users' AS table_name, count(*) FILTER (WHERE id IN (SELECT id FROM gone)) AS removed_rows,
       CAST(0 AS BIGINT) AS nullified_rows, count(*) FILTER (WHERE id NOT IN (SELECT id FROM gone)) AS remaining_rows FROM users
UNION ALL
SELECT 'monthly_contributions', count(*) FILTER (WHERE member_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE member_id NOT IN (SELECT id FROM gone) AND verified_by IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE member_id NOT IN (SELECT id FROM gone)) FROM monthly_contributions
UNION ALL
SELECT 'penalties', count(*) FILTER (WHERE member_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE member_id NOT IN (SELECT id FROM gone) AND created_by IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE member_id NOT IN (SELECT id FROM gone)) FROM penalties
UNION ALL
SELECT 'notifications', count(*) FILTER (WHERE user_id IN (SELECT id FROM gone)), 0,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM gone)) FROM notifications
UNION ALL
SELECT 'expenses', 0, count(*) FILTER (WHERE created_by IN (SELECT id FROM gone)), count(*) FROM expenses
UNION ALL
SELECT 'backup_history', 0, count(*) FILTER (WHERE created_by IN (SELECT id FROM gone)), count(*) FROM backup_history
