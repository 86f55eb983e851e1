WITH split AS (
    SELECT row_id, string_split(nullif(trim(study_memberships, '|'), ''), '|') AS pairs FROM participant_versions
)
SELECT row_id, string_split(pairs[1], '=')[1] AS study_id, string_split(pairs[1], '=')[2] AS external_id,
    coalesce(len(list_filter(pairs, lambda pair: pair != '')), 0)::INTEGER AS memberships
FROM split
