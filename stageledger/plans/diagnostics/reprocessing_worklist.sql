SELECT line_id, record_id, study_id, external_id, instance_guid, finished_on,
    CASE 0 WHEN in_parent THEN 'in_parent' WHEN in_study_project THEN 'in_study_project'
        WHEN in_parquet THEN 'in_parquet' ELSE 'in_scores' END AS first_missing,
    concat(in_parent, in_study_project, in_parquet, in_scores) LIKE '%0%1%' AS found_later,
    ((SELECT epoch_us(max(finished_on)) FROM snapshot_load) - epoch_us(finished_on)) // 1000000 AS age_s
FROM snapshot_load
WHERE was_completed = 1 AND in_scores = 0
