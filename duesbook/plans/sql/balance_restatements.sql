-- Net balance of each month by the UTC month its paid entries were recorded in, with the balance so far.
WITH f AS (
  SELECT DISTINCT 'd' AS k, id, rtrim(month_year) AS month, created_at, amount, status FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'p', id, rtrim(month_year), created_at, amount, status FROM penalties
  UNION ALL SELECT DISTINCT 'e', id, rtrim(month_year), created_at, -amount, status FROM expenses),
g AS (SELECT month, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS entered, sum(amount) AS change
      FROM f WHERE lower(rtrim(status)) = 'paid' GROUP BY ALL)
SELECT month, entered, CAST(change AS DECIMAL(38, 2)) AS change,
       CAST(sum(change) OVER (PARTITION BY month ORDER BY entered NULLS FIRST ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 2)) AS balance
FROM g
