WITH typed AS (
    SELECT row_id, uploaded_on AS text,
        CASE WHEN regexp_full_match(uploaded_on,
            ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
        THEN make_timestamp(epoch_us(try_cast(
            regexp_replace(trim(uploaded_on), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ
        ))) END AS uploaded,
        CASE WHEN COLUMNS('^(exported|created|modified|event)_') BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(COLUMNS('^(exported|created|modified|event)_')) END
    FROM exports
)
SELECT row_id, uploaded AS uploaded_on, exported_on, created_on, modified_on, event_timestamp,
    text IS NOT NULL AND uploaded IS NULL AS unreadable
FROM typed
