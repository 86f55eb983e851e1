SELECT health_code, device_name, count(upload_s) AS uploads, count(*) FILTER (upload_s < 0) AS early_uploads,
    max(-upload_s) AS ahead_s
FROM snapshot_load JOIN record_delays USING (line_id)
WHERE health_code IS NOT NULL
GROUP BY health_code, device_name
HAVING early_uploads >= greatest(3, uploads / 2)
