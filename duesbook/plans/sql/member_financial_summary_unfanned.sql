-- Lifetime dues and penalties per member account with true sums.
WITH d AS (SELECT DISTINCT id, rtrim(month_year) AS m, member_id, amount, lower(rtrim(status)) AS s FROM monthly_contributions),
     p AS (SELECT DISTINCT id, member_id, amount, lower(rtrim(status)) AS s FROM penalties),
     dg AS (SELECT member_id, count(DISTINCT m) AS tm, sum(amount) AS tc,
                   sum(CASE WHEN s = 'paid' THEN amount ELSE 0 END) AS pc FROM d GROUP BY member_id),
     pg AS (SELECT member_id, count(*) AS np, sum(amount) AS tp,
                   sum(CASE WHEN s = 'paid' THEN amount ELSE 0 END) AS pp FROM p GROUP BY member_id)
SELECT u.id AS member_id, u.username, u.full_name,
       coalesce(tm, 0) AS total_months,
       CAST(tc AS DECIMAL(38, 2)) AS total_contributions,
       CAST(coalesce(pc, 0) AS DECIMAL(38, 2)) AS paid_contributions,
       coalesce(np, 0) AS total_penalties,
       CAST(tp AS DECIMAL(38, 2)) AS total_penalty_amount,
       CAST(coalesce(pp, 0) AS DECIMAL(38, 2)) AS paid_penalties
FROM users u LEFT JOIN dg ON dg.member_id = u.id LEFT JOIN pg ON pg.member_id = u.id
WHERE lower(rtrim(u.role)) = 'member'
