-- Pending penalties per member id.
WITH p AS (SELECT DISTINCT id, member_id, amount, lower(rtrim(status)) AS s, due_date FROM penalties)
SELECT member_id, count(*) AS pending_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS pending_amount,
       min(due_date) AS oldest_due_date
FROM p WHERE s = 'pending' GROUP BY member_id
