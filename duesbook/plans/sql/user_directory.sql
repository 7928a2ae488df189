-- All accounts without passwords.
SELECT id, username, full_name, email, phone, role, created_at, last_login, is_active FROM users
