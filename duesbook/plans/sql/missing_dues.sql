-- Active member accounts created before April 2024 with no paid or partial dues for 2024-03.
SELECT u.id AS member_id, u.username, u.full_name FROM users u
WHERE lower(rtrim(u.role)) = 'member' AND u.is_active AND u.created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM monthly_contributions d WHERE d.member_id = u.id AND rtrim(d.month_year) = '2024-03'
                  AND lower(rtrim(d.status)) IN ('paid', 'partial'))
