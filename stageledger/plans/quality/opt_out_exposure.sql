SELECT user_id, record_id, study_id,
    user_id IN (SELECT user_id FROM eligible_participants) AS still_eligible,
    (record_id IN (SELECT record_id FROM study_view_keys))::INTEGER AS in_study_project,
    (record_id IN (SELECT record_id FROM parquet_keys))::INTEGER AS in_parquet,
    (record_id IN (SELECT record_id FROM score_keys))::INTEGER AS in_scores
FROM participants AS p
JOIN delivered_uploads AS d ON d.study_id = p.study_ids[1] AND d.external_id = p.external_id
WHERE user_id IN (
    SELECT user_id FROM deny_list UNION SELECT user_id FROM participant_details WHERE sharing_scope = 'no_sharing'
)
