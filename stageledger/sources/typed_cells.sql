-- Every stored ledger line with its flags and times read.
WITH cells AS (
    SELECT * EXCLUDE (event_timestamp_x) REPLACE (coalesce(event_timestamp_x, event_timestamp) AS event_timestamp)
    FROM ledger_snapshots
), times AS (
    SELECT line_id,
        CASE WHEN regexp_full_match(COLUMNS('_on$|_timestamp$'),
            ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
        THEN make_timestamp(epoch_us(try_cast(
            regexp_replace(trim(COLUMNS('_on$|_timestamp$')), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ
        ))) END
    FROM cells
)
SELECT line_id, snapshot_version, record_id,
    CASE WHEN was_completed IN ('1', '1.0') THEN 1 WHEN was_completed IN ('0', '0.0') THEN 0 END AS was_completed,
    if(in_parent IN ('1', '1.0'), 1, 0) AS in_parent,
    if(in_study_project IN ('1', '1.0'), 1, 0) AS in_study_project,
    if(in_parquet IN ('1', '1.0'), 1, 0) AS in_parquet,
    if(in_scores IN ('1', '1.0'), 1, 0) AS in_scores,
    assessment_id, times.started_on, external_id, health_code, study_id, study_memberships, instance_guid,
    app_version, assessment_revision, client_time_zone, times.created_on, declined, device_name,
    times.event_timestamp, times.exported_on, times.finished_on, languages, times.modified_on, os_name, os_version,
    schedule_guid, session_guid, session_instance_guid, session_instance_start_day, session_start_event_id,
    times.uploaded_on
FROM cells JOIN times USING (line_id)
