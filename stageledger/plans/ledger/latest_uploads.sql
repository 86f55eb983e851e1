SELECT record_id, row_id, health_code, participant_version, instance_guid, export_times.uploaded_on,
    count(*) OVER (PARTITION BY record_id) AS uploads
FROM exports JOIN export_times USING (row_id)
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY exports.uploaded_on IS NULL DESC, export_times.uploaded_on DESC NULLS LAST, row_id DESC
) = 1
