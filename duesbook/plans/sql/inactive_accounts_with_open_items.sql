-- Deactivated accounts with open dues or pending penalties.
WITH f AS (SELECT DISTINCT 'd' AS k, id, member_id, amount, lower(rtrim(status)) AS s FROM monthly_contributions
           UNION ALL SELECT DISTINCT 'p', id, member_id, amount, lower(rtrim(status)) FROM penalties),
     g AS (SELECT member_id,
                  coalesce(sum(amount) FILTER (WHERE k = 'd' AND s IN ('pending', 'partial', 'overdue')), 0) AS od,
                  coalesce(sum(amount) FILTER (WHERE k = 'p' AND s = 'pending'), 0) AS pp
           FROM f WHERE (k = 'd' AND s IN ('pending', 'partial', 'overdue')) OR (k = 'p' AND s = 'pending')
           GROUP BY member_id)
SELECT u.id AS user_id, u.username, CAST(od AS DECIMAL(38, 2)) AS open_dues, CAST(pp AS DECIMAL(38, 2)) AS pending_penalties
FROM users u JOIN g ON g.member_id = u.id WHERE u.is_active = false
