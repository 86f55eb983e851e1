WITH paired AS (
    SELECT d.* EXCLUDE (row_id, instance_guid, external_id, study_id, assessment_guid, client_time_zone),
        e.was_completed, e.user_id, e.declined, e.started_on, e.finished_on, e.event_timestamp,
        coalesce(e.instance_guid, d.instance_guid) AS instance_guid,
        coalesce(e.external_id, d.external_id) AS external_id,
        coalesce(e.study_id, d.study_id) AS study_id,
        coalesce(d.assessment_guid, e.assessment_guid) AS assessment_guid,
        coalesce(d.client_time_zone, e.client_time_zone) AS client_time_zone
    FROM expected_assessments AS e
    FULL JOIN delivered_uploads AS d
        ON e.instance_guid = d.instance_guid AND e.external_id IS NOT DISTINCT FROM d.external_id
), orphans AS (
    SELECT record_id FROM study_view_keys
    UNION SELECT record_id FROM parquet_keys
    UNION SELECT record_id FROM score_keys
    EXCEPT SELECT record_id FROM delivered_uploads
), all_rows AS (
    SELECT *, (record_id IS NOT NULL)::INTEGER AS in_parent FROM paired
    UNION ALL BY NAME
    SELECT record_id, 0 AS in_parent FROM orphans
)
SELECT record_id, was_completed, in_parent, coalesce(in_study_project, 0) AS in_study_project,
    coalesce(in_parquet, 0) AS in_parquet, coalesce(in_scores, 0) AS in_scores,
    assessment_id, started_on, external_id, health_code, study_id, study_memberships, instance_guid,
    app_name, app_version, assessment_guid, assessment_revision, client_time_zone, created_on, declined, device_name,
    event_timestamp, export_event_timestamp, exported_on, finished_on, languages, modified_on, os_name, os_version,
    participant_version, schedule_guid, sdk_version, session_guid, session_instance_guid, session_instance_start_day,
    session_start_event_id, uploaded_on, user_id
FROM all_rows
LEFT JOIN study_view_keys USING (record_id)
LEFT JOIN parquet_keys USING (record_id)
LEFT JOIN score_keys USING (record_id)
