-- Monthly statement per member account.
WITH f AS (SELECT DISTINCT 'd' AS k, id, rtrim(month_year) AS m, member_id, amount, lower(rtrim(status)) AS s FROM monthly_contributions
           UNION ALL SELECT DISTINCT 'p', id, rtrim(month_year), member_id, amount, lower(rtrim(status)) FROM penalties),
     g AS (SELECT member_id, m,
                  coalesce(sum(amount) FILTER (WHERE k = 'd'), 0) AS dt,
                  coalesce(sum(amount) FILTER (WHERE k = 'd' AND s = 'paid'), 0) AS dp,
                  coalesce(sum(amount) FILTER (WHERE k = 'p' AND s IN ('pending', 'paid')), 0) AS pt,
                  coalesce(sum(amount) FILTER (WHERE k = 'p' AND s = 'paid'), 0) AS pp
           FROM f WHERE member_id IN (SELECT id FROM users) GROUP BY member_id, m)
SELECT member_id, m AS month_year, CAST(dt AS DECIMAL(38, 2)) AS dues_total, CAST(dp AS DECIMAL(38, 2)) AS dues_paid,
       CAST(pt AS DECIMAL(38, 2)) AS penalties_total, CAST(pp AS DECIMAL(38, 2)) AS penalties_paid,
       CAST(dt - dp + pt - pp AS DECIMAL(38, 2)) AS open_amount
FROM g
