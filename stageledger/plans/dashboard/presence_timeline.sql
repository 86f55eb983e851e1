WITH names AS (
    SELECT study_id, min(study_name || '(' || project_id || ')') AS study_label FROM studies GROUP BY study_id
)
SELECT line_id, study_id, study_label,
    row_number() OVER (ORDER BY study_id NULLS LAST, started_on NULLS LAST, line_id) AS overall_rank,
    row_number() OVER (PARTITION BY study_id ORDER BY started_on NULLS LAST, line_id) AS study_rank,
    started_on::DATE AS started_day, was_completed, in_parent, in_study_project, in_parquet, in_scores
FROM snapshot_load LEFT JOIN names USING (study_id)
