SELECT record_id, 1 AS in_scores, count(*) AS listings
FROM score_records
WHERE record_id != '' AND file_id IN (SELECT score_file_id FROM study_asset_catalog)
GROUP BY record_id
