-- Paid share of each month's billed dues, by amount and by entries.
WITH d AS (SELECT DISTINCT id, rtrim(month_year) AS m, amount, lower(rtrim(status)) AS s FROM monthly_contributions),
     g AS (SELECT m, sum(amount) AS billed, coalesce(sum(amount) FILTER (WHERE s = 'paid'), 0) AS paid,
                  count(*) AS entries, count(*) FILTER (WHERE s = 'paid') AS paid_entries FROM d GROUP BY m)
SELECT m AS month_year, CAST(billed AS DECIMAL(38, 2)) AS billed, CAST(paid AS DECIMAL(38, 2)) AS paid,
       entries, paid_entries,
       CASE WHEN billed <> 0 THEN CAST(paid AS DOUBLE) / CAST(billed AS DOUBLE) END AS amount_rate,
       CAST(paid_entries AS DOUBLE) / entries AS entry_rate
FROM g
