WITH RECURSIVE claims AS (
    SELECT DISTINCT health_code, study_id, external_id
    FROM participant_versions JOIN membership_split USING (row_id)
    WHERE external_id != ''
), links AS (
    SELECT DISTINCT a.health_code AS one, b.health_code AS other
    FROM claims AS a JOIN claims AS b USING (study_id, external_id)
), reachable AS (
    SELECT health_code, health_code AS reached FROM participant_versions
    UNION
    SELECT health_code, other FROM reachable JOIN links ON one = reached
)
SELECT health_code, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reachable GROUP BY health_code
