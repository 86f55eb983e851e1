SELECT stage, variable, n, dof, statistic, p_value FROM independence_tests WHERE pooled
