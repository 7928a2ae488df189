-- Per-month summary with true sums: each ledger aggregated on its own, then joined.
WITH d AS (SELECT DISTINCT id, rtrim(month_year) AS m, member_id, amount, lower(rtrim(status)) AS s FROM monthly_contributions),
     p AS (SELECT DISTINCT id, rtrim(month_year) AS m, member_id, amount FROM penalties WHERE lower(rtrim(status)) = 'paid'),
     e AS (SELECT DISTINCT id, rtrim(month_year) AS m, amount FROM expenses WHERE lower(rtrim(status)) = 'paid'),
     dg AS (SELECT m, count(DISTINCT member_id) AS tm, sum(amount) AS tc,
                   sum(CASE WHEN s = 'paid' THEN amount ELSE 0 END) AS pc,
                   sum(CASE WHEN s = 'pending' THEN amount ELSE 0 END) AS pend
            FROM d GROUP BY m),
     pg AS (SELECT m, count(DISTINCT member_id) AS mp, sum(amount) AS tp FROM p GROUP BY m),
     eg AS (SELECT m, sum(amount) AS te FROM e GROUP BY m)
SELECT dg.m AS month_year, dg.tm AS total_members,
       CAST(tc AS DECIMAL(38, 2)) AS total_contributions,
       CAST(pc AS DECIMAL(38, 2)) AS paid_contributions,
       CAST(pend AS DECIMAL(38, 2)) AS pending_contributions,
       coalesce(mp, 0) AS members_with_penalties,
       CAST(tp AS DECIMAL(38, 2)) AS total_penalties,
       CAST(te AS DECIMAL(38, 2)) AS total_expenses,
       CAST(pc + coalesce(tp, 0) - coalesce(te, 0) AS DECIMAL(38, 2)) AS monthly_balance
FROM dg LEFT JOIN pg ON pg.m = dg.m LEFT JOIN eg ON eg.m = dg.m
ORDER BY dg.m DESC
