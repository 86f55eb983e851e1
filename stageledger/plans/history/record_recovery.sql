WITH records AS (
    SELECT min(snapshot_version) AS first_version, min(snapshot_version) FILTER (in_scores = 1) AS first_scored
    FROM snapshot_history
    WHERE record_id IS NOT NULL
    GROUP BY record_id
)
SELECT first_version, snapshot_version, count(*) AS cohort_size,
    count(*) FILTER (first_scored <= snapshot_version) AS recovered, 100 * recovered / cohort_size AS pct
FROM records JOIN stored_versions ON snapshot_version >= first_version
WHERE first_scored IS NULL OR first_scored > first_version
GROUP BY first_version, snapshot_version
