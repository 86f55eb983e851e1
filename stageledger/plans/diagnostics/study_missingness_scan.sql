SELECT study AS study_id, stage, variable, n, dof, statistic, p_value, worst_category
FROM independence_tests
WHERE study IS NOT NULL AND dof >= 1
