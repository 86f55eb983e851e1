SELECT record_id, coalesce(COLUMNS('^in_'), 0)
FROM study_view_keys FULL JOIN parquet_keys USING (record_id) FULL JOIN score_keys USING (record_id)
