WITH steps AS (
    SELECT *, lag(app_version) OVER (PARTITION BY health_code, os_name ORDER BY started_on, line_id) AS from_version
    FROM snapshot_load
    WHERE was_completed IS NOT NULL AND started_on IS NOT NULL AND health_code IS NOT NULL
        AND os_name IS NOT NULL AND app_version IS NOT NULL
)
SELECT os_name, from_version, app_version AS to_version, count(*) AS moves, count(DISTINCT health_code) AS users,
    min(started_on) AS first_move, max(started_on) AS last_move
FROM steps
WHERE from_version != app_version
GROUP BY ALL
