SELECT record_id, 1 AS in_study_project, count(*) AS listings
FROM study_view_records
WHERE record_id != '' AND view_id IN (SELECT view_id FROM study_asset_catalog)
GROUP BY record_id
