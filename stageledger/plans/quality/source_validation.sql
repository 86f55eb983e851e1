WITH reports AS (
    SELECT instance_guid, declined, user_id NOT IN (SELECT user_id FROM participants) AS is_stranger,
        list_bool_or(list_transform([started_on, finished_on, event_timestamp], lambda text: text IS NOT NULL AND
            CASE WHEN regexp_full_match(text,
                ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
            THEN make_timestamp(epoch_us(try_cast(
                regexp_replace(trim(text), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ
            ))) END IS NULL
        )) AS has_bad_time
    FROM adherence
), uploads AS (
    SELECT record_id, unreadable, client_form, known.health_code AS owner
    FROM exports
    JOIN export_times USING (row_id)
    JOIN client_info_flatten USING (row_id)
    LEFT JOIN current_versions AS known USING (health_code, participant_version)
), versions AS (
    SELECT study_id, row_id < max(row_id) OVER (PARTITION BY health_code, participant_version) AS is_rewritten
    FROM participant_versions JOIN membership_split USING (row_id)
), checks (source_table, check_name, bad_rows, total_rows) AS (
    SELECT 'adherence', 'no_instance', count(*) FILTER (instance_guid IS NULL), count(*) FROM reports
    UNION ALL SELECT 'adherence', 'no_declined', count(*) FILTER (declined IS NULL), count(*) FROM reports
    UNION ALL SELECT 'adherence', 'bad_time', count(*) FILTER (has_bad_time), count(*) FROM reports
    UNION ALL SELECT 'adherence', 'unknown_user', count(*) FILTER (is_stranger), count(*) FROM reports
    UNION ALL SELECT 'exports', 'no_record', count(*) FILTER (record_id IS NULL), count(*) FROM uploads
    UNION ALL SELECT 'exports', 'bad_time', count(*) FILTER (unreadable), count(*) FROM uploads
    UNION ALL SELECT 'exports', 'bad_client_info', count(*) FILTER (client_form = 'unreadable'), count(*) FROM uploads
    UNION ALL SELECT 'exports', 'unknown_version', count(*) FILTER (owner IS NULL), count(*) FROM uploads
    UNION ALL SELECT 'participants', 'no_study', count(*) FILTER (study_ids[1] IS NULL), count(*) FROM participants
    UNION ALL SELECT 'participant_versions', 'no_membership', count(*) FILTER (study_id IS NULL), count(*) FROM versions
    UNION ALL SELECT 'participant_versions', 'repeated_version', count(*) FILTER (is_rewritten), count(*) FROM versions
)
SELECT * FROM checks
