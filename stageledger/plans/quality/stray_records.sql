WITH listed AS (
    SELECT 'in_study_project' AS stage, study_id AS listed_study, record_id
    FROM study_view_records JOIN study_asset_catalog USING (view_id)
    UNION
    SELECT 'in_parquet', study_id, recordid
    FROM parquet_records
    JOIN picked_datasets USING (folder_id, dataset_name)
    JOIN study_asset_catalog ON parquet_folder_id = folder_id
    UNION
    SELECT 'in_scores', study_id, record_id FROM score_records JOIN study_asset_catalog ON score_file_id = file_id
)
SELECT stage, listed_study, record_id,
    CASE WHEN study_id IS NOT NULL THEN 'other_study'
        WHEN record_id IN (SELECT record_id FROM exports) THEN 'dropped_upload'
        ELSE 'never_exported' END AS reason,
    study_id AS home_study
FROM listed LEFT JOIN delivered_uploads USING (record_id)
WHERE record_id != '' AND study_id IS DISTINCT FROM listed_study
