WITH used AS (
    SELECT *, date_trunc('week', started_on)::DATE + 6 AS week_end FROM snapshot_load WHERE was_completed = 1
), weeks AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM used
)
SELECT week_end, count(line_id) AS n_completed,
    100 * avg(in_parent) AS pct_parent, 100 * avg(in_study_project) AS pct_study_project,
    100 * avg(in_parquet) AS pct_parquet, 100 * avg(in_scores) AS pct_scores
FROM weeks LEFT JOIN used USING (week_end)
GROUP BY week_end
