-- Paid money per month and payment method across the three ledgers.
WITH f AS (SELECT DISTINCT 'd' AS k, id, rtrim(month_year) AS m, lower(rtrim(payment_method)) AS pm, amount, lower(rtrim(status)) AS s FROM monthly_contributions
           UNION ALL SELECT DISTINCT 'p', id, rtrim(month_year), lower(rtrim(payment_method)), amount, lower(rtrim(status)) FROM penalties
           UNION ALL SELECT DISTINCT 'e', id, rtrim(month_year), lower(rtrim(payment_method)), amount, lower(rtrim(status)) FROM expenses)
SELECT m AS month_year, pm AS payment_method,
       CAST(coalesce(sum(amount) FILTER (WHERE k = 'd'), 0) AS DECIMAL(38, 2)) AS dues_paid,
       CAST(coalesce(sum(amount) FILTER (WHERE k = 'p'), 0) AS DECIMAL(38, 2)) AS penalties_paid,
       CAST(coalesce(sum(amount) FILTER (WHERE k = 'e'), 0) AS DECIMAL(38, 2)) AS expenses_paid
FROM f WHERE s = 'paid' GROUP BY m, pm
