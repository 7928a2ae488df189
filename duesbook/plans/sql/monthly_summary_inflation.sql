-- Per month with dues: the summary's balance, in which each ledger's sum counts once for every
-- combination of rows of the other two, against the true paid balance.
WITH entries AS (
  SELECT DISTINCT 'dues' AS ledger, id, rtrim(month_year) AS month_year, amount, lower(rtrim(status)) = 'paid' AS paid FROM monthly_contributions
  UNION ALL SELECT DISTINCT 'fines', id, rtrim(month_year), amount, lower(rtrim(status)) = 'paid' FROM penalties
  UNION ALL SELECT DISTINCT 'costs', id, rtrim(month_year), amount, lower(rtrim(status)) = 'paid' FROM expenses),
months AS (
  SELECT month_year,
         count(*) FILTER (WHERE ledger = 'dues') AS dues_rows,
         greatest(count(*) FILTER (WHERE ledger = 'fines' AND paid), 1) AS fine_rows,
         greatest(count(*) FILTER (WHERE ledger = 'costs' AND paid), 1) AS cost_rows,
         coalesce(sum(amount) FILTER (WHERE ledger = 'dues' AND paid), 0) AS dues,
         coalesce(sum(amount) FILTER (WHERE ledger = 'fines' AND paid), 0) AS fines,
         sum(amount) FILTER (WHERE ledger = 'costs' AND paid) AS costs
  FROM entries GROUP BY month_year),
balances AS (
  SELECT month_year, dues + fines - coalesce(costs, 0) AS true_balance,
         dues * fine_rows * cost_rows + fines * dues_rows * cost_rows - costs * dues_rows * fine_rows AS view_balance
  FROM months WHERE dues_rows > 0)
SELECT month_year, CAST(view_balance AS DECIMAL(38, 2)) AS view_balance, CAST(true_balance AS DECIMAL(38, 2)) AS true_balance,
       CAST(view_balance - true_balance AS DECIMAL(38, 2)) AS inflation
FROM balances
