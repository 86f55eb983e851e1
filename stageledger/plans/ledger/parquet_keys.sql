SELECT recordid AS record_id, 1 AS in_parquet, count(*) AS listings
FROM parquet_records JOIN picked_datasets USING (folder_id, dataset_name)
WHERE recordid != '' AND folder_id IN (SELECT parquet_folder_id FROM study_asset_catalog)
GROUP BY recordid
