WITH lenders AS (
    SELECT * FROM typed_cells
    WHERE in_parent = 1 AND snapshot_version = (SELECT max(snapshot_version) FROM ledger_snapshots)
), work AS (
    SELECT DISTINCT ON (instance_guid) instance_guid, assessment_id, session_guid
    FROM lenders
    WHERE assessment_id IS NOT NULL AND session_guid IS NOT NULL
    ORDER BY line_id
), recovered AS (
    SELECT lost.in_parent, lost.study_id, lost.client_time_zone, work.assessment_id, work.session_guid,
        lent.app_version, lent.device_name, lent.os_name, lent.os_version
    FROM diagnosis_cohort AS lost
    LEFT JOIN work USING (instance_guid)
    LEFT JOIN lenders AS lent
        ON lent.study_id = lost.study_id AND lent.external_id = lost.external_id AND lent.started_on IS NOT NULL
    WHERE lost.in_parent = 0
    QUALIFY row_number() OVER (
        PARTITION BY lost.line_id ORDER BY abs(epoch_us(lent.started_on) - epoch_us(lost.started_on)), lent.line_id
    ) = 1
), examined AS (
    SELECT * FROM recovered WHERE assessment_id IS DISTINCT FROM 'fnamea'
    UNION ALL BY NAME
    SELECT * FROM diagnosis_cohort WHERE in_parent = 1
)
SELECT variable, category, count(*) FILTER (in_parent = 0) AS n_missing, count(*) FILTER (in_parent = 1) AS n_present,
    n_missing / nullif(n_present, 0) AS odds
FROM examined UNPIVOT (category FOR variable IN (
    app_version, device_name, os_name, os_version, assessment_id, session_guid, study_id, client_time_zone
))
GROUP BY variable, category
HAVING count(*) > 10
