SELECT folder_id,
    if(bool_or(dataset_name = 'dataset_archivemetadata_v1'), 'dataset_archivemetadata_v1', 'dataset_metadata')
        AS dataset_name
FROM parquet_records
WHERE dataset_name IN ('dataset_archivemetadata_v1', 'dataset_metadata')
GROUP BY folder_id
