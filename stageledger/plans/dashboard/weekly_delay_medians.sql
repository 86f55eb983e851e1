WITH used AS (
    SELECT date_trunc('week', started_on)::DATE + 6 AS week_end, delay_values.*
    FROM snapshot_load JOIN delay_values USING (line_id)
), weeks AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM used
)
SELECT week_end, metric, count(seconds) AS n, median(seconds) AS median_s, median(wrapped) AS median_wrapped
FROM (SELECT * FROM delay_metrics, weeks) LEFT JOIN used USING (week_end, metric)
GROUP BY week_end, metric
