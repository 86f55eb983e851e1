WITH work AS (
    SELECT study_id, finished_on::DATE AS entry_day,
        if(created_on IS NULL, NULL, greatest(finished_on, created_on)::DATE) AS clear_day
    FROM snapshot_load
    WHERE was_completed = 1 AND study_id IS NOT NULL AND finished_on IS NOT NULL
), calendar AS (
    SELECT study_id, unnest(generate_series(
        min(entry_day), (SELECT max(greatest(entry_day, clear_day)) FROM work), INTERVAL 1 DAY
    ))::DATE AS backlog_day
    FROM work
    GROUP BY study_id
)
SELECT study_id, backlog_day,
    count(*) FILTER (entry_day = backlog_day) AS entered, count(*) FILTER (clear_day = backlog_day) AS cleared,
    count(*) FILTER (entry_day <= backlog_day) - count(*) FILTER (clear_day <= backlog_day) AS backlog
FROM calendar JOIN work USING (study_id)
GROUP BY study_id, backlog_day
