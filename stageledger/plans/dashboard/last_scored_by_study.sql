SELECT study_id, min(study_name) AS study_name, max(finished_on) AS last_finished_on
FROM snapshot_load JOIN studies USING (study_id)
WHERE in_scores = 1
GROUP BY study_id
