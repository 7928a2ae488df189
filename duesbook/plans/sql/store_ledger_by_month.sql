-- Rows and amount per ledger and month, copies of a row counted once.
SELECT table_name, month, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT 'monthly_contributions' AS table_name, rtrim(month_year) AS month, id, amount FROM monthly_contributions
      UNION ALL SELECT DISTINCT 'penalties', rtrim(month_year), id, amount FROM penalties
      UNION ALL SELECT DISTINCT 'expenses', rtrim(month_year), id, amount FROM expenses)
GROUP BY ALL
