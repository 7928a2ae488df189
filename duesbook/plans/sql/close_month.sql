-- Dues that fall overdue, fines and new bills when December 2025 closes.
WITH dues AS (SELECT DISTINCT id, rtrim(month_year) AS month, member_id, amount, lower(rtrim(status)) AS status
              FROM monthly_contributions),
     late AS (SELECT u.id AS member_id FROM users u JOIN dues d ON d.member_id = u.id
              WHERE d.month = '2025-12' AND d.status IN ('pending', 'overdue')
                AND NOT EXISTS (SELECT 1 FROM penalties p WHERE p.member_id = u.id AND rtrim(p.month_year) = '2025-12'
                                AND lower(rtrim(p.penalty_type)) = 'late payment')
              GROUP BY u.id HAVING sum(d.amount) > 0),
     unbilled AS (SELECT id AS member_id FROM users
                  WHERE is_active AND lower(rtrim(role)) = 'member'
                    AND id NOT IN (SELECT member_id FROM dues WHERE month = '2026-01'))
SELECT 'overdue' AS change, id, member_id, amount FROM dues WHERE month = '2025-12' AND status = 'pending'
UNION ALL
SELECT 'fine', (SELECT coalesce(max(id), 0) FROM penalties) + row_number() OVER (ORDER BY member_id), member_id, 100.00 FROM late
UNION ALL
SELECT 'bill', (SELECT coalesce(max(id), 0) FROM monthly_contributions) + row_number() OVER (ORDER BY member_id), member_id, 500.00
FROM unbilled
