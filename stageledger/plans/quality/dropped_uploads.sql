WITH judged AS (
    SELECT row_id, record_id, e.health_code, e.participant_version,
        CASE WHEN record_id IS NULL THEN 'no_record'
            WHEN row_id NOT IN (SELECT row_id FROM latest_uploads) THEN 'superseded'
            WHEN v.health_code IS NULL THEN 'unknown_version'
            ELSE 'untracked_study' END AS reason
    FROM exports AS e
    ANTI JOIN delivered_uploads USING (row_id)
    LEFT JOIN current_versions AS v USING (health_code, participant_version)
)
SELECT row_id, record_id, reason, (
    SELECT max(v.participant_version) FROM participant_versions AS v
    WHERE reason = 'unknown_version' AND v.health_code = judged.health_code
        AND v.participant_version < judged.participant_version
) AS fallback_version
FROM judged
