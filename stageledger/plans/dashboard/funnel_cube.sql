SELECT lpad(bin(15 - grouping(study_id, assessment_id, os_name, month_end)), 4, '0') AS grain,
    study_id, assessment_id, os_name, month_end,
    count(*) FILTER (was_completed = 1) AS n_completed,
    count(*) FILTER (in_parent = 1) AS n_parent,
    count(*) FILTER (in_study_project = 1) AS n_study_project,
    count(*) FILTER (in_parquet = 1) AS n_parquet,
    count(*) FILTER (in_scores = 1) AS n_scores,
    100 * n_scores / nullif(n_completed, 0) AS pct_scores
FROM (SELECT *, last_day(started_on) AS month_end FROM snapshot_load WHERE was_completed IS NOT NULL)
GROUP BY CUBE (study_id, assessment_id, os_name, month_end)
HAVING count(*) > 0
