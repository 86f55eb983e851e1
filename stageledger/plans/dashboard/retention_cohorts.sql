WITH active AS (
    SELECT health_code, last_day(started_on) AS month_end,
        min(last_day(started_on)) OVER (PARTITION BY health_code) AS cohort_month
    FROM snapshot_load
    WHERE health_code IS NOT NULL AND started_on IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT health_code) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month_end) FROM active)))) AS later
    FROM active
    GROUP BY cohort_month
)
SELECT grid.cohort_month, later::INTEGER AS months_later, cohort_size, count(DISTINCT health_code) AS active_users,
    active_users / cohort_size AS retention
FROM grid
LEFT JOIN active
    ON active.cohort_month = grid.cohort_month AND date_diff('month', active.cohort_month, month_end) = later
GROUP BY grid.cohort_month, later, cohort_size
