SELECT concat(coalesce(was_completed::VARCHAR, '?'), in_parent, in_study_project, in_parquet, in_scores) AS pattern,
    was_completed, in_parent, in_study_project, in_parquet, in_scores, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY replace(pattern, '?', '1')))::BIGINT AS merged_count
FROM snapshot_load
GROUP BY was_completed, in_parent, in_study_project, in_parquet, in_scores
