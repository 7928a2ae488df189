-- Backup outcomes per normalized backup type.
SELECT lower(rtrim(backup_type)) AS backup_type, count(*) AS runs,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'success') AS succeeded,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'failed') AS failed,
       max(created_at) FILTER (WHERE lower(rtrim(status)) = 'success') AS last_success,
       CAST(coalesce(sum(file_size) FILTER (WHERE lower(rtrim(status)) = 'success'), 0) AS BIGINT) AS stored_bytes
FROM backup_history GROUP BY 1
