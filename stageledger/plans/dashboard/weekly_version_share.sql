SELECT date_trunc('week', started_on)::DATE + 6 AS week_end, os_name, app_version,
    count(DISTINCT health_code) AS users,
    users / nullif(sum(users) OVER (PARTITION BY week_end, os_name), 0) AS share
FROM snapshot_load
WHERE was_completed IS NOT NULL AND started_on IS NOT NULL AND os_name IS NOT NULL AND app_version IS NOT NULL
GROUP BY week_end, os_name, app_version
