WITH per_instance AS (
    SELECT study_id, count(*) AS lines, max(COLUMNS('^(was|in)_'))
    FROM snapshot_load
    WHERE was_completed IS NOT NULL AND study_id IS NOT NULL AND instance_guid IS NOT NULL
    GROUP BY study_id, external_id, instance_guid
)
SELECT study_id, sum(lines)::BIGINT AS ledger_rows, count(*) AS instances,
    sum(was_completed)::BIGINT AS n_completed,
    sum(was_completed * in_parent)::BIGINT AS n_parent,
    sum(was_completed * in_study_project)::BIGINT AS n_study_project,
    sum(was_completed * in_parquet)::BIGINT AS n_parquet,
    sum(was_completed * in_scores)::BIGINT AS n_scores
FROM per_instance
GROUP BY study_id
