SELECT line_id,
    unnest(['completion', 'upload', 'export', 'store']) AS metric,
    unnest([completion_s, upload_s, export_s, store_s]) AS seconds,
    unnest([completion_wrapped, upload_wrapped, export_wrapped, store_wrapped]) AS wrapped
FROM record_delays
