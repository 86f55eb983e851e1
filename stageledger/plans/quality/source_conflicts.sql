WITH compared AS (
    SELECT record_id, unnest(['study_id', 'assessment_guid', 'client_time_zone']) AS field,
        unnest([e.study_id, e.assessment_guid, e.client_time_zone]) AS expected_value,
        unnest([d.study_id, d.assessment_guid, d.client_time_zone]) AS delivered_value
    FROM expected_assessments AS e
    JOIN delivered_uploads AS d
        ON e.instance_guid = d.instance_guid AND e.external_id IS NOT DISTINCT FROM d.external_id
)
SELECT *, if(field = 'study_id', expected_value, delivered_value) AS kept_value, count(*) AS pairs
FROM compared
WHERE expected_value != delivered_value
GROUP BY ALL
