SELECT study_id, date_trunc('week', uploaded_on)::DATE + 6 AS week_end, count(DISTINCT record_id) AS records,
    records - count(DISTINCT record_id) FILTER (was_completed IS NOT NULL) AS unreported,
    100 * unreported / records AS pct_unreported
FROM snapshot_load
WHERE in_parent = 1 AND record_id IS NOT NULL
GROUP BY study_id, week_end
