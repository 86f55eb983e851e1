WITH counted AS (
    SELECT * FROM snapshot_history WHERE was_completed IS NOT NULL
), framed AS (
    SELECT *, time_frame = 'beginning' OR started_on > TIMESTAMP '2023-01-01' AS in_frame
    FROM (VALUES ('beginning'), ('2023')) AS frames (time_frame),
        (SELECT * FROM stored_versions LEFT JOIN counted USING (snapshot_version))
)
SELECT snapshot_version, time_frame, stage, max(started_on) AS as_of,
    count(*) FILTER (
        in_frame AND [was_completed, in_parent, in_study_project, in_parquet, in_scores][stage_order] = 1
    ) AS n,
    100 * n / nullif(count(*) FILTER (in_frame AND was_completed = 1), 0) AS pct
FROM stage_places, framed
GROUP BY snapshot_version, time_frame, stage
