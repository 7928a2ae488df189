-- Net paid balance per month and its running total in month order.
WITH f AS (
  SELECT DISTINCT 'd' AS k, id, rtrim(month_year) AS m, lower(rtrim(status)) AS s, amount FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'p', id, rtrim(month_year), lower(rtrim(status)), amount FROM penalties
  UNION ALL SELECT DISTINCT 'e', id, rtrim(month_year), lower(rtrim(status)), amount FROM expenses),
g AS (
  SELECT m, coalesce(sum(CASE WHEN s = 'paid' THEN CASE k WHEN 'e' THEN -amount ELSE amount END END), 0) AS net
  FROM f GROUP BY m)
SELECT m AS month, CAST(net AS DECIMAL(38, 2)) AS net_balance,
       CAST(sum(net) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative_balance
FROM g
