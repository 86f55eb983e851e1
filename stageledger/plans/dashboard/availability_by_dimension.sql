SELECT dimension, category, count(*) AS n_completed,
    100 * avg(in_parent) AS pct_parent, 100 * avg(in_study_project) AS pct_study_project,
    100 * avg(in_parquet) AS pct_parquet, 100 * avg(in_scores) AS pct_scores
FROM snapshot_load UNPIVOT (category FOR dimension IN (assessment_id, study_id, os_name))
WHERE was_completed = 1
GROUP BY dimension, category
