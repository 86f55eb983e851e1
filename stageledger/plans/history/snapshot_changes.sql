WITH states AS (
    SELECT snapshot_version, record_id,
        concat(max(in_parent), max(in_study_project), max(in_parquet), max(in_scores)) AS state
    FROM snapshot_history
    WHERE record_id IS NOT NULL
    GROUP BY snapshot_version, record_id
), steps AS (
    SELECT snapshot_version, lag(snapshot_version) OVER (ORDER BY snapshot_version) AS previous_version
    FROM stored_versions
    QUALIFY previous_version IS NOT NULL
), grid AS (
    SELECT * FROM steps, (SELECT DISTINCT record_id FROM states)
)
SELECT grid.snapshot_version, grid.record_id, previous_version, was.state AS old_state, now.state AS new_state,
    CASE WHEN was.state IS NULL THEN 'added'
        WHEN now.state IS NULL THEN 'removed'
        WHEN now.state NOT LIKE replace(was.state, '0', '_') THEN 'regressed'
        ELSE 'advanced' END AS change_kind
FROM grid
LEFT JOIN states AS was ON was.record_id = grid.record_id AND was.snapshot_version = grid.previous_version
LEFT JOIN states AS now ON now.record_id = grid.record_id AND now.snapshot_version = grid.snapshot_version
WHERE was.state IS DISTINCT FROM now.state
