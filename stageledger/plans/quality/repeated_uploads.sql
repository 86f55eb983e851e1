SELECT health_code, instance_guid, count(*) AS uploads, count(DISTINCT record_id) AS records,
    if(records = 1, 'retry', 'duplicate') AS kind,
    min(times.created_on) AS first_created, max(times.created_on) AS last_created
FROM exports JOIN export_times AS times USING (row_id)
WHERE health_code IS NOT NULL AND instance_guid IS NOT NULL AND record_id IS NOT NULL
GROUP BY health_code, instance_guid
HAVING count(*) > 1
