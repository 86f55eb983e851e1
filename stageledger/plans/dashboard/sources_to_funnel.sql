SELECT stage, stage_order,
    coalesce(sum([was_completed, in_parent, in_study_project, in_parquet, in_scores][stage_order]), 0)::BIGINT AS n,
    100 * n / nullif(sum(was_completed), 0) AS pct
FROM stage_places LEFT JOIN ledger_build ON was_completed IS NOT NULL AND assessment_id IS DISTINCT FROM 'fnamea'
GROUP BY stage, stage_order
