-- Normalized dues rows that can be kept: valid month, existing member, allowed enums.
WITH d AS (SELECT DISTINCT * FROM monthly_contributions)
SELECT d.id, rtrim(d.month_year) AS month_year, d.member_id, d.amount, d.payment_date,
       lower(rtrim(d.payment_method)) AS payment_method, d.reference_number, lower(rtrim(d.status)) AS status,
       CASE WHEN d.verified_by IN (SELECT id FROM users) THEN d.verified_by END AS verified_by,
       d.verified_at, d.notes, d.created_at, d.updated_at
FROM d
WHERE regexp_full_match(rtrim(d.month_year), '[0-9]{4}-(0[1-9]|1[0-2])')
  AND d.member_id IN (SELECT id FROM users)
  AND (d.status IS NULL OR lower(rtrim(d.status)) IN ('pending', 'paid', 'partial', 'overdue'))
  AND (d.payment_method IS NULL OR lower(rtrim(d.payment_method)) IN ('cash', 'bank_transfer', 'gcash', 'paymaya'))
