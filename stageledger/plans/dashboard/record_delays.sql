SELECT line_id,
    floor((epoch_us(finished_on) - epoch_us(started_on)) / 1e6)::BIGINT AS completion_s,
    floor((epoch_us(uploaded_on) - epoch_us(finished_on)) / 1e6)::BIGINT AS upload_s,
    floor((epoch_us(exported_on) - epoch_us(finished_on)) / 1e6)::BIGINT AS export_s,
    floor((epoch_us(created_on) - epoch_us(finished_on)) / 1e6)::BIGINT AS store_s,
    (completion_s % 86400 + 86400) % 86400 AS completion_wrapped,
    (upload_s % 86400 + 86400) % 86400 AS upload_wrapped,
    (export_s % 86400 + 86400) % 86400 AS export_wrapped,
    (store_s % 86400 + 86400) % 86400 AS store_wrapped
FROM snapshot_load
