-- Settlement lag of paid penalties per month.
WITH p AS (SELECT DISTINCT id, rtrim(month_year) AS m, lower(rtrim(status)) AS s, due_date, paid_date FROM penalties)
SELECT m AS month_year, count(*) AS paid_count, CAST(avg(paid_date - due_date) AS DOUBLE) AS avg_lag_days,
       CAST(max(paid_date - due_date) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE paid_date > due_date) AS late_count
FROM p WHERE s = 'paid' AND paid_date IS NOT NULL GROUP BY m
