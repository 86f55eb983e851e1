WITH files AS (
    SELECT instance_guid, external_id, times.created_on
    FROM exports
    JOIN export_times AS times USING (row_id)
    JOIN current_versions USING (health_code, participant_version)
)
SELECT DISTINCT user_id, instance_guid, finished_on, study_id, external_id, finished_on + INTERVAL 24 HOUR AS due_on
FROM expected_assessments AS e
WHERE was_completed = 1 AND instance_guid IS NOT NULL AND due_on < (SELECT max(created_on) FROM export_times)
    AND NOT EXISTS (
        SELECT 1 FROM files AS f
        WHERE f.instance_guid = e.instance_guid AND f.external_id IS NOT DISTINCT FROM e.external_id
            AND f.created_on BETWEEN e.finished_on - INTERVAL 24 HOUR AND e.finished_on + INTERVAL 24 HOUR
    )
