-- Number of accounts.
SELECT count(*) AS total FROM users
