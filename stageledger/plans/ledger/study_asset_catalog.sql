WITH located AS (
    SELECT project_id, study_id,
        first(asset_id ORDER BY list_order, asset_id)
            FILTER (asset_name = 'Raw Data View' AND asset_type = 'EntityView') AS view_id,
        first(asset_id ORDER BY list_order, asset_id)
            FILTER (asset_name = 'Participant Versions' AND asset_type = 'TableEntity') AS versions_table_id,
        first(asset_id ORDER BY list_order, asset_id)
            FILTER (asset_name = 'parquet' AND asset_type = 'Folder') AS parquet_folder_id,
        first(asset_id ORDER BY list_order, asset_id)
            FILTER (asset_name = 'scores' AND asset_type = 'Folder') AS score_folder_id
    FROM studies LEFT JOIN assets ON parent_id = project_id
    GROUP BY project_id, study_id
)
SELECT *, (
    SELECT first(asset_id ORDER BY list_order, asset_id) FROM assets
    WHERE parent_id = score_folder_id AND contains(asset_name, study_id)
) AS score_file_id
FROM located
