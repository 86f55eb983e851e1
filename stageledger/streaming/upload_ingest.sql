SELECT row_id, record_id, study_id, external_id, os_name, app_version, times.uploaded_on, times.created_on
FROM exports
JOIN export_times AS times USING (row_id)
JOIN client_info_flatten USING (row_id)
JOIN current_versions USING (health_code, participant_version)
WHERE record_id IS NOT NULL AND study_id IN (SELECT study_id FROM studies)
