SELECT key_path, count(DISTINCT row_id) AS row_count, count(DISTINCT row_id) FILTER (value IS NOT NULL) AS filled_count,
    min(created_on) AS first_seen, max(created_on) AS last_seen
FROM client_info_values JOIN export_times USING (row_id)
GROUP BY key_path
