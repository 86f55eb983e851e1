SELECT study_id, date_trunc('week', started_on)::DATE + 6 AS week_end, count(*) AS n_started,
    count(*) FILTER (was_completed = 1) AS n_completed, count(*) FILTER (declined) AS n_declined
FROM expected_assessments
WHERE started_on IS NOT NULL
GROUP BY ALL
