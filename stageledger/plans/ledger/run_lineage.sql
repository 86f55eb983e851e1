WITH inputs AS (
    SELECT 'table' AS input_kind, 'exports' AS input_id, NULL::VARCHAR AS dataset_name, count(*) AS row_count
    FROM exports
    UNION
    SELECT 'table', 'participant_versions', NULL, count(*) FROM participant_versions
    UNION
    SELECT 'view', c.view_id, NULL, (SELECT count(*) FROM study_view_records AS r WHERE r.view_id = c.view_id)
    FROM study_asset_catalog AS c
    UNION
    SELECT 'parquet_folder', parquet_folder_id, p.dataset_name,
        (SELECT count(*) FROM parquet_records AS r WHERE r.folder_id = p.folder_id AND r.dataset_name = p.dataset_name)
    FROM study_asset_catalog LEFT JOIN picked_datasets AS p ON p.folder_id = parquet_folder_id
    UNION
    SELECT 'score_file', score_file_id, NULL, (SELECT count(*) FROM score_lines WHERE file_id = score_file_id)
    FROM study_asset_catalog
)
SELECT * FROM inputs WHERE input_id IS NOT NULL
