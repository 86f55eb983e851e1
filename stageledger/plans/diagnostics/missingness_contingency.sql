SELECT stage, variable, category, count(*) FILTER (present = 0) AS n_missing, count(*) FILTER (present = 1) AS n_present
FROM examined_categories
GROUP BY stage, variable, category
HAVING count(*) > 10
