WITH claims AS (
    SELECT record_id, instance_guid, place, string_split(pair, '=') AS parts
    FROM ledger_build, unnest(string_split(trim(study_memberships, '|'), '|')) WITH ORDINALITY AS pairs (pair, place)
    WHERE was_completed IS NULL
)
SELECT claims.record_id, user_id, study_id, external_id, work.instance_guid,
    if(min(place) = 1, 'stray_space', 'later_membership') AS cause
FROM claims
JOIN ledger_build AS work
    ON work.instance_guid = claims.instance_guid AND study_id = trim(parts[1]) AND trim(external_id) = trim(parts[2])
WHERE in_parent = 0 AND trim(external_id) != ''
GROUP BY ALL
