WITH worst AS (
    SELECT study_id, stage AS worst_stage
    FROM reprocessing_worklist JOIN stage_places ON stage = first_missing
    GROUP BY study_id, stage, stage_order
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY count(*) DESC, stage_order) = 1
)
SELECT study_id, count(DISTINCT external_id) AS participants,
    count(*) FILTER (was_completed = 1) AS n_completed,
    count(*) FILTER (was_completed = 1 AND in_scores = 1) AS n_scored,
    100 * n_scored / nullif(n_completed, 0) AS pct_scored,
    any_value(worst_stage) AS worst_stage, median(store_s) AS median_store_s, max(started_on) AS last_started_on
FROM (SELECT DISTINCT study_id FROM studies)
LEFT JOIN worst USING (study_id)
LEFT JOIN snapshot_load USING (study_id)
LEFT JOIN record_delays USING (line_id)
GROUP BY study_id
