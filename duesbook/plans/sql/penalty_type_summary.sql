-- Penalties per normalized kind and status.
WITH p AS (SELECT DISTINCT id, lower(regexp_replace(penalty_type, '^\s+|\s+$', '', 'g')) AS t,
                  lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s, amount FROM penalties)
SELECT t AS penalty_type, s AS status, count(*) AS penalty_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM p GROUP BY t, s
