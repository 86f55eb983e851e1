SELECT user_id, study_id, external_id, instance_guid,
    (finished_on IS NOT NULL AND NOT coalesce(declined, false))::INTEGER AS was_completed,
    assessment_guid, client_time_zone, declined,
    CASE WHEN regexp_full_match(COLUMNS('^(started|finished|event)_'),
        ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
    THEN make_timestamp(epoch_us(try_cast(
        regexp_replace(trim(COLUMNS('^(started|finished|event)_')), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ
    ))) END
FROM adherence JOIN eligible_participants USING (user_id, study_id)
