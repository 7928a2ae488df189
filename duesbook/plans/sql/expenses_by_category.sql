-- Spending per month and normalized category, all statuses and paid only.
WITH e AS (SELECT DISTINCT id, rtrim(month_year) AS m, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS c,
                  amount, lower(rtrim(status)) AS s FROM expenses)
SELECT m AS month_year, c AS category, count(*) AS expense_count,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE s = 'paid'), 0) AS DECIMAL(38, 2)) AS paid_amount
FROM e GROUP BY m, c
