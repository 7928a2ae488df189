-- All accounts without passwords, as written to and read back from JSON.
SELECT id, username, full_name, email, phone, role, created_at, last_login, is_active FROM users
