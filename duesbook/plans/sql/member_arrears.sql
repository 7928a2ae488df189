-- Member accounts with pending or overdue dues.
WITH d AS (SELECT DISTINCT id, rtrim(month_year) AS m, member_id, amount, lower(rtrim(status)) AS s FROM monthly_contributions),
     g AS (SELECT member_id, coalesce(sum(amount) FILTER (WHERE s = 'pending'), 0) AS pa,
                  coalesce(sum(amount) FILTER (WHERE s = 'overdue'), 0) AS oa, count(DISTINCT m) AS mi
           FROM d WHERE s IN ('pending', 'overdue') GROUP BY member_id)
SELECT u.id AS member_id, u.username, u.full_name, CAST(pa AS DECIMAL(38, 2)) AS pending_amount,
       CAST(oa AS DECIMAL(38, 2)) AS overdue_amount, mi AS months_in_arrears
FROM users u JOIN g ON g.member_id = u.id WHERE lower(rtrim(u.role)) = 'member'
