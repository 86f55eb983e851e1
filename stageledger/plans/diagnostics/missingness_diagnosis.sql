SELECT stage, variable, category, n_missing, n_present, n_missing / nullif(n_present, 0) AS odds, p_value
FROM missingness_contingency JOIN missingness_chi_square USING (stage, variable)
WHERE p_value < 0.001
