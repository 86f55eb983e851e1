-- A row per cohort row, stage at which it is examined, and condition that it has.
WITH conditions AS (
    SELECT * REPLACE (was_completed::VARCHAR AS was_completed), study_id AS study FROM diagnosis_cohort
), categories AS (
    SELECT * FROM conditions UNPIVOT (category FOR variable IN (
        was_completed, assessment_id, study_id, app_version, assessment_revision, client_time_zone, declined,
        device_name, languages, os_name, os_version, schedule_guid, session_guid, session_instance_guid,
        session_instance_start_day, session_start_event_id
    ))
)
SELECT study, 'in_study_project' AS stage, variable, category, in_study_project AS present FROM categories
UNION ALL SELECT study, 'in_parquet', variable, category, in_parquet FROM categories WHERE in_study_project = 1
UNION ALL SELECT study, 'in_scores', variable, category, in_scores FROM categories WHERE in_parquet = 1
