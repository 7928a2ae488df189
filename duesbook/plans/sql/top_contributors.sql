-- The 100 member ids with the largest lifetime paid dues.
WITH d AS (SELECT DISTINCT id, member_id, amount, lower(rtrim(status)) AS s FROM monthly_contributions),
     t AS (SELECT member_id, CAST(sum(amount) AS DECIMAL(38, 2)) AS paid_total FROM d WHERE s = 'paid' GROUP BY member_id)
SELECT CAST(row_number() OVER (ORDER BY paid_total DESC, member_id) AS INTEGER) AS rank, member_id, paid_total
FROM t ORDER BY paid_total DESC, member_id LIMIT 100
