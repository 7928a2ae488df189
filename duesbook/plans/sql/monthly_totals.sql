-- Paid dues, expenses and penalties of month 2024-03, net balance and label.
WITH d AS (SELECT DISTINCT id, rtrim(month_year) AS m, lower(rtrim(status)) AS s, amount FROM monthly_contributions),
     p AS (SELECT DISTINCT id, rtrim(month_year) AS m, lower(rtrim(status)) AS s, amount FROM penalties),
     e AS (SELECT DISTINCT id, rtrim(month_year) AS m, lower(rtrim(status)) AS s, amount FROM expenses),
     t AS (SELECT (SELECT coalesce(sum(amount), 0) FROM d WHERE m = '2024-03' AND s = 'paid') AS tc,
                  (SELECT coalesce(sum(amount), 0) FROM e WHERE m = '2024-03' AND s = 'paid') AS te,
                  (SELECT coalesce(sum(amount), 0) FROM p WHERE m = '2024-03' AND s = 'paid') AS tp)
SELECT '2024-03' AS month,
       CAST(tc AS DECIMAL(38, 2)) AS total_contributions,
       CAST(te AS DECIMAL(38, 2)) AS total_expenses,
       CAST(tp AS DECIMAL(38, 2)) AS total_penalties,
       CAST(tc + tp - te AS DECIMAL(38, 2)) AS net_balance,
       CASE WHEN tc + tp - te > 0 THEN 'Surplus' WHEN tc + tp - te < 0 THEN 'Deficit' ELSE 'Balanced' END AS financial_status
FROM t
