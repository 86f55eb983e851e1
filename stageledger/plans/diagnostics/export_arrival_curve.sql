WITH work AS (
    SELECT study_id, finished_on, store_s,
        (SELECT greatest(max(finished_on), max(created_on)) FROM snapshot_load) AS latest
    FROM snapshot_load JOIN record_delays USING (line_id)
    WHERE was_completed = 1 AND study_id IS NOT NULL
), horizons AS (
    SELECT unnest(['1 minute', '10 minutes', '1 hour', '1 day', '7 days', '30 days']) AS horizon
)
SELECT study_id, horizon, epoch(horizon::INTERVAL)::BIGINT AS horizon_s,
    count(*) FILTER (finished_on + horizon::INTERVAL <= latest) AS due,
    count(*) FILTER (finished_on + horizon::INTERVAL <= latest AND store_s <= epoch(horizon::INTERVAL)) AS arrived,
    100 * arrived / nullif(due, 0) AS pct
FROM work, horizons
GROUP BY study_id, horizon
