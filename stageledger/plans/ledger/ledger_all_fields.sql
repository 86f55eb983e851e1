WITH further (record_id, source, field, field_value) AS (
    SELECT record_id, 'client', key_path, value
    FROM delivered_uploads JOIN client_info_values USING (row_id)
    WHERE key_path NOT IN ('appName', 'appVersion', 'deviceName', 'osName', 'osVersion', 'sdkVersion') AND value != ''
    UNION ALL
    SELECT record_id, 'exports', 'row_id', row_id::VARCHAR FROM delivered_uploads
    UNION ALL
    SELECT record_id, 'participant_versions', 'row_id', max(written.row_id)::VARCHAR
    FROM delivered_uploads JOIN participant_versions AS written USING (health_code, participant_version)
    GROUP BY record_id
)
SELECT further.*, count(*) AS ledger_rows, max(in_scores) AS in_scores
FROM further JOIN ledger_build USING (record_id)
GROUP BY ALL
