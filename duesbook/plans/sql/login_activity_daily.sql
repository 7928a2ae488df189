-- Audit rows and distinct accounts per UTC day and action.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, action, count(*) AS events,
       count(DISTINCT user_id) AS accounts
FROM audit_logs WHERE created_at IS NOT NULL GROUP BY 1, 2
