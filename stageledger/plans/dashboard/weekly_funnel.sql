WITH used AS (
    SELECT *, date_trunc('week', started_on)::DATE + 6 AS week_end FROM snapshot_load WHERE was_completed IS NOT NULL
), weeks AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM used
)
SELECT week_end, stage,
    coalesce(sum([was_completed, in_parent, in_study_project, in_parquet, in_scores][stage_order]), 0)::BIGINT AS n,
    100 * n / nullif(sum(was_completed), 0) AS pct
FROM stage_places, weeks LEFT JOIN used USING (week_end)
GROUP BY week_end, stage
