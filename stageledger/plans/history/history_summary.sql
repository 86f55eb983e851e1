SELECT snapshot_version, count(*) AS row_count, count(was_completed) AS n_tracked,
    count(*) FILTER (in_scores = 1) AS n_scores, count(event_timestamp) AS n_event_times,
    count(DISTINCT record_id) AS n_records, max(event_timestamp) AS last_event
FROM snapshot_history
GROUP BY snapshot_version
