WITH used AS (
    SELECT * FROM snapshot_load WHERE study_id IS NOT NULL AND external_id IS NOT NULL AND session_guid IS NOT NULL
)
SELECT study_id, external_id, session_guid,
    count(*) FILTER (was_completed = 1) AS n_completed,
    count(*) FILTER (in_parent = 1) AS n_parent,
    count(*) FILTER (in_study_project = 1) AS n_study_project,
    count(*) FILTER (in_parquet = 1) AS n_parquet,
    count(*) FILTER (in_scores = 1) AS n_scores
FROM (SELECT DISTINCT study_id, external_id FROM used)
JOIN (SELECT DISTINCT study_id, session_guid FROM used) USING (study_id)
LEFT JOIN used USING (study_id, external_id, session_guid)
GROUP BY ALL
