WITH used AS (
    SELECT *, [was_completed, in_parent, in_study_project, in_parquet, in_scores] AS flags
    FROM snapshot_load
    WHERE study_id IS NOT NULL AND uploaded_on IS NOT NULL
), attempts AS (
    SELECT study_id, stage, line_id, uploaded_on, flags[stage_order] AS passed,
        sum(passed) OVER in_order AS passed_so_far, lead(line_id) OVER in_order IS NULL AS is_last
    FROM used JOIN stage_places ON stage_order > 2 AND flags[stage_order - 1] = 1
    WINDOW in_order AS (PARTITION BY study_id, stage ORDER BY uploaded_on, line_id)
)
SELECT study_id, stage, first(line_id ORDER BY uploaded_on, line_id) AS first_line_id,
    min(uploaded_on) AS run_start, max(uploaded_on) AS run_end, count(*) AS lost, bool_or(is_last) AS ongoing
FROM attempts
WHERE passed = 0
GROUP BY study_id, stage, passed_so_far
HAVING count(*) >= 5
