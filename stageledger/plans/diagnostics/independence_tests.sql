-- Pearson's test per stage and variable: inside each study, and `pooled` over all rows.
WITH counts AS (
    SELECT grouping(study) = 1 AS pooled, study, stage, variable, category,
        count(*) AS size, count(*) FILTER (present = 0) AS missing
    FROM examined_categories
    GROUP BY stage, variable, category, ROLLUP (study)
    HAVING count(*) > 10
), cells AS (
    SELECT *, size * sum(missing) OVER test / sum(size) OVER test AS expected,
        greatest(abs(missing - expected) - if(count(*) OVER test = 2, 0.5, 0), 0) AS gap
    FROM counts
    WINDOW test AS (PARTITION BY pooled, study, stage, variable)
), tests AS (
    SELECT pooled, study, stage, variable, sum(size)::BIGINT AS n, count(*) - 1 AS dof,
        sum(gap * gap / expected + gap * gap / (size - expected)) AS statistic,
        first(category ORDER BY missing / size DESC, category) AS worst_category
    FROM cells
    WHERE expected > 0 AND expected < size
    GROUP BY pooled, study, stage, variable
)
-- With a = dof / 2 and x = statistic / 2, the upper tail is the sum of x^b e^-x / b! over b = a - 1, a - 2, ... >= 0.
-- An odd dof adds the two-sided normal tail at sqrt(statistic), here by the trapezoid rule on Craig's integral.
SELECT *, CASE WHEN statistic = 0 THEN 1 ELSE
    coalesce(list_sum(list_transform(range(1, dof // 2 + 1),
        lambda i: exp((dof / 2 - i) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 - i + 1)))), 0)
    + dof % 2 * list_sum(list_transform(range(-4000, 4001),
        lambda i: exp(-statistic / 2 * pow(cosh(i / 100), 2)) / cosh(i / 100))) / (100 * pi())
    END AS p_value
FROM tests
