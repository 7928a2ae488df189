-- Uploaded dues entries that cannot be inserted, with the first failing column.
WITH e AS (
  SELECT *, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS amt FROM contribution_entries),
v AS (
  SELECT *, CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?')
                 THEN round(try_cast(regexp_extract(amt, '^(-?[0-9]+(\.[0-9]{1,3})?)', 1) AS DECIMAL(38, 3)), 2) END AS amt_val
  FROM e),
r AS (
  SELECT entry_seq, batch_id,
         CASE WHEN NOT coalesce(regexp_full_match(rtrim(month_year), '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'month_year'
              WHEN member_id IS NULL OR member_id NOT IN (SELECT id FROM users) THEN 'member_id'
              WHEN amt_val IS NULL OR abs(amt_val) >= 100000000 THEN 'amount'
              WHEN payment_date IS NOT NULL AND NOT (regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(payment_date, '%Y-%m-%d') IS NOT NULL) THEN 'payment_date'
              WHEN payment_method IS NOT NULL AND lower(rtrim(payment_method)) NOT IN ('cash', 'bank_transfer', 'gcash', 'paymaya') THEN 'payment_method'
              WHEN status IS NOT NULL AND lower(rtrim(status)) NOT IN ('pending', 'paid', 'partial', 'overdue') THEN 'status'
              WHEN length(reference_number) > 100 THEN 'reference_number' END AS reason
  FROM v)
SELECT entry_seq, batch_id, reason FROM r WHERE reason IS NOT NULL
