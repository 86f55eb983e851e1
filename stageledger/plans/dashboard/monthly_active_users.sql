WITH used AS (
    SELECT health_code, date_trunc('month', started_on) AS month_start FROM snapshot_load
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start FROM used
)
SELECT last_day(month_start) AS month_end, count(DISTINCT health_code) AS active_users,
    month_start = max(month_start) OVER () AS is_latest
FROM months LEFT JOIN used USING (month_start)
GROUP BY month_start
