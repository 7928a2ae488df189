-- Dues rows of month 2024-03 with its member's name and that member's same-month penalties.
WITH d AS (SELECT DISTINCT id, rtrim(month_year) AS m, member_id, amount, status, payment_date FROM monthly_contributions),
     p AS (SELECT DISTINCT id, rtrim(month_year) AS m, member_id, amount FROM penalties),
     pg AS (SELECT member_id, m, sum(amount) AS ps, count(*) AS pn FROM p GROUP BY member_id, m)
SELECT d.m AS month_year, u.full_name, d.amount AS contribution, d.status AS contribution_status,
       d.payment_date, CAST(coalesce(pg.ps, 0) AS DECIMAL(38, 2)) AS penalties,
       coalesce(pg.pn, 0) AS penalty_count
FROM d JOIN users u ON u.id = d.member_id
LEFT JOIN pg ON pg.member_id = d.member_id AND pg.m = d.m
WHERE d.m = '2024-03'
