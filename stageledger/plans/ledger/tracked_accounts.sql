WITH accounts AS (
    SELECT user_id, study_ids[1] AS study_id, external_id,
        CASE WHEN regexp_full_match(created_on,
            ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
        THEN make_timestamp(epoch_us(try_cast(
            regexp_replace(trim(created_on), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ
        ))) END AS created
    FROM participants
    WHERE study_ids[1] IN (SELECT study_id FROM studies)
)
SELECT accounts.*,
    coalesce(created > TIMESTAMP '2023-05-09 18:03:39.567' AND sharing_scope = 'no_sharing', false) AS new_opt_out
FROM accounts LEFT JOIN participant_details USING (user_id)
