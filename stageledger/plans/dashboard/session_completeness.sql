WITH lenders AS (
    SELECT DISTINCT ON (instance_guid) instance_guid, session_guid, session_instance_guid
    FROM snapshot_load
    WHERE session_guid IS NOT NULL AND session_instance_guid IS NOT NULL
    ORDER BY session_guid, session_instance_guid
), per_sitting AS (
    SELECT study_id, external_id, coalesce(own.session_guid, lent.session_guid) AS session,
        coalesce(own.session_instance_guid, lent.session_instance_guid) AS sitting, count(*) AS n,
        if(external_id IS NULL OR session IS NULL OR sitting IS NULL, NULL, avg(in_scores)) AS scored
    FROM snapshot_load AS own LEFT JOIN lenders AS lent USING (instance_guid)
    WHERE was_completed = 1
    GROUP BY study_id, external_id, session, sitting
)
SELECT study_id, session AS session_guid, count(scored) AS sittings, count(*) FILTER (scored = 1) AS fully_scored,
    count(*) FILTER (scored > 0 AND scored < 1) AS partly_scored, count(*) FILTER (scored = 0) AS unscored,
    sum(if(scored IS NULL, n, 0))::BIGINT AS unplaced, 100 * fully_scored / nullif(sittings, 0) AS pct_fully_scored
FROM per_sitting
GROUP BY study_id, session
