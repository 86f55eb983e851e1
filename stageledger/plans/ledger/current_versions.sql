SELECT health_code, participant_version, study_memberships, client_time_zone, languages, study_id, external_id
FROM participant_versions JOIN membership_split USING (row_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY health_code, participant_version)
