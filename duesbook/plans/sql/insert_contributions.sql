-- Uploaded dues entries that pass every rule, typed, with ids after the highest existing id.
WITH e AS (
  SELECT *, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS amt FROM contribution_entries),
v AS (
  SELECT *, CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?')
                 THEN round(try_cast(regexp_extract(amt, '^(-?[0-9]+(\.[0-9]{1,3})?)', 1) AS DECIMAL(38, 3)), 2) END AS amt_val
  FROM e),
ok AS (
  SELECT * FROM v
  WHERE coalesce(regexp_full_match(rtrim(month_year), '[0-9]{4}-(0[1-9]|1[0-2])'), false)
    AND member_id IN (SELECT id FROM users)
    AND amt_val IS NOT NULL AND abs(amt_val) < 100000000
    AND (payment_date IS NULL OR (regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND try_strptime(payment_date, '%Y-%m-%d') IS NOT NULL))
    AND (payment_method IS NULL OR lower(rtrim(payment_method)) IN ('cash', 'bank_transfer', 'gcash', 'paymaya'))
    AND (status IS NULL OR lower(rtrim(status)) IN ('pending', 'paid', 'partial', 'overdue'))
    AND (reference_number IS NULL OR length(reference_number) <= 100))
SELECT (SELECT coalesce(max(id), 0) FROM monthly_contributions) + row_number() OVER (ORDER BY entry_seq) AS id,
       rtrim(month_year) AS month_year, member_id, CAST(amt_val AS DECIMAL(10, 2)) AS amount,
       CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) AS payment_date,
       coalesce(lower(rtrim(payment_method)), 'cash') AS payment_method, reference_number,
       coalesce(lower(rtrim(status)), 'pending') AS status,
       CAST(NULL AS BIGINT) AS verified_by, CAST(NULL AS TIMESTAMPTZ) AS verified_at, notes,
       uploaded_at AS created_at, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM ok
