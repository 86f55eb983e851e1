WITH used AS (
    SELECT study_id, date_trunc('week', started_on)::DATE + 6 AS week_end,
        [was_completed, in_parent, in_study_project, in_parquet, in_scores] AS flags
    FROM snapshot_load
    WHERE was_completed = 1 AND study_id IS NOT NULL AND started_on IS NOT NULL
), weekly AS (
    SELECT study_id, stage, week_end, count(*) AS due, count(*) FILTER (flags[stage_order] = 1) AS passed
    FROM used JOIN stage_places ON stage_order > 1 AND flags[stage_order - 1] = 1
    GROUP BY ALL
)
SELECT now.*,
    coalesce(sum(earlier.due), 0)::BIGINT AS prior_due, coalesce(sum(earlier.passed), 0)::BIGINT AS prior_passed,
    now.due > 10 AND prior_due > 10
        AND 5 * now.passed * prior_due + now.due * prior_due <= 5 * prior_passed * now.due AS alert
FROM weekly AS now
LEFT JOIN weekly AS earlier
    ON earlier.study_id = now.study_id AND earlier.stage = now.stage
    AND earlier.week_end BETWEEN now.week_end - 28 AND now.week_end - 7
GROUP BY now.study_id, now.stage, now.week_end, now.due, now.passed
