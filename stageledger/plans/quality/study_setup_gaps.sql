WITH needs AS (
    SELECT project_id, study_id,
        unnest(['view_id', 'versions_table_id', 'parquet_folder_id', 'score_folder_id', 'score_file_id']) AS lacks,
        unnest([view_id, versions_table_id, parquet_folder_id, score_folder_id, score_file_id]) AS found,
        unnest([project_id, project_id, project_id, project_id, score_folder_id]) AS folder_id,
        unnest(['Raw Data View', 'Participant Versions', 'parquet', 'scores', study_id]) AS wanted
    FROM study_asset_catalog
)
SELECT DISTINCT ON (project_id, study_id, lacks) project_id, study_id, lacks,
    CASE WHEN asset_id IS NULL THEN 'absent'
        WHEN asset_name = wanted THEN 'wrong_type'
        ELSE 'wrong_name' END AS problem,
    asset_id AS near_miss, asset_name AS near_name
FROM needs
LEFT JOIN assets ON parent_id = folder_id AND (
    lower(trim(asset_name)) = lower(wanted) OR lacks = 'score_file_id' AND contains(lower(asset_name), lower(wanted))
)
WHERE found IS NULL
ORDER BY list_order, asset_id
