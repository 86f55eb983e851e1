SELECT date_trunc('week', times.uploaded_on)::DATE + 6 AS week_end, os_name, app_version,
    count(DISTINCT health_code) AS users, count(*) AS uploads
FROM exports JOIN export_times AS times USING (row_id) JOIN client_info_flatten USING (row_id)
WHERE health_code IS NOT NULL AND times.uploaded_on IS NOT NULL AND os_name IS NOT NULL AND app_version IS NOT NULL
GROUP BY ALL
