-- Paid totals, net balance and label for every month present in any ledger.
WITH f AS (
  SELECT DISTINCT 'd' AS k, id, rtrim(month_year) AS m, lower(rtrim(status)) AS s, amount FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'p', id, rtrim(month_year), lower(rtrim(status)), amount FROM penalties
  UNION ALL SELECT DISTINCT 'e', id, rtrim(month_year), lower(rtrim(status)), amount FROM expenses),
g AS (
  SELECT m,
         coalesce(sum(amount) FILTER (WHERE k = 'd' AND s = 'paid'), 0) AS tc,
         coalesce(sum(amount) FILTER (WHERE k = 'e' AND s = 'paid'), 0) AS te,
         coalesce(sum(amount) FILTER (WHERE k = 'p' AND s = 'paid'), 0) AS tp
  FROM f GROUP BY m)
SELECT m AS month,
       CAST(tc AS DECIMAL(38, 2)) AS total_contributions,
       CAST(te AS DECIMAL(38, 2)) AS total_expenses,
       CAST(tp AS DECIMAL(38, 2)) AS total_penalties,
       CAST(tc + tp - te AS DECIMAL(38, 2)) AS net_balance,
       CASE WHEN tc + tp - te > 0 THEN 'Surplus' WHEN tc + tp - te < 0 THEN 'Deficit' ELSE 'Balanced' END AS financial_status
FROM g
