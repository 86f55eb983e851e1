WITH used AS (
    SELECT * REPLACE (coalesce(started_on, uploaded_on) AS started_on)
    FROM ledger_build
    WHERE assessment_id IS DISTINCT FROM 'fnamea'
), items AS (
    SELECT unnest(['week', 'assessment_id', 'study_id', 'os_name']) AS section,
        unnest([(date_trunc('week', started_on)::DATE + 6)::VARCHAR, assessment_id, study_id, os_name]) AS item,
        in_parent, in_study_project, in_parquet, in_scores
    FROM used
    WHERE was_completed = 1
), spans AS (
    SELECT unnest(['completion', 'upload', 'export', 'store']) AS metric,
        epoch_us(unnest([finished_on, uploaded_on, exported_on, created_on]))
            - epoch_us(unnest([started_on, finished_on, finished_on, finished_on])) AS micros
    FROM used
)
SELECT 'intersection' AS section,
    concat(coalesce(was_completed::VARCHAR, '?'), in_parent, in_study_project, in_parquet, in_scores) AS item,
    'rows' AS metric, count(*)::DOUBLE AS amount
FROM used
GROUP BY item
UNION ALL
SELECT section, item, metric, 100 * avg(flag)
FROM items UNPIVOT (flag FOR metric IN (in_parent, in_study_project, in_parquet, in_scores))
WHERE item IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'delay', 'all', metric, median(floor(micros / 1e6))
FROM delay_metrics LEFT JOIN spans USING (metric)
GROUP BY metric
