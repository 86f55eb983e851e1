SELECT record_id, row_id, study_id, external_id, instance_guid, health_code, participant_version, study_memberships,
    client_time_zone, languages, assessment_id, assessment_guid, assessment_revision, schedule_guid, session_guid,
    session_instance_guid, session_instance_start_day, session_start_event_id,
    app_name, app_version, device_name, os_name, os_version, sdk_version,
    times.uploaded_on, times.exported_on, times.created_on, times.modified_on,
    times.event_timestamp AS export_event_timestamp
FROM exports
SEMI JOIN latest_uploads USING (row_id)
JOIN export_times AS times USING (row_id)
JOIN client_info_flatten USING (row_id)
JOIN current_versions USING (health_code, participant_version)
WHERE study_id IN (SELECT study_id FROM studies)
