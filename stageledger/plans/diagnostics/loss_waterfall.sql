WITH absent AS (
    SELECT count(*) AS cohort_rows, count(*) FILTER (in_study_project = 0) AS v,
        count(*) FILTER (in_parquet = 0) AS p, count(*) FILTER (in_scores = 0) AS s
    FROM diagnosis_cohort
), steps AS (
    SELECT unnest(['total', 'in_study_project', 'in_parquet', 'in_scores']) AS step,
        unnest([s, v, p - v, s - p]) AS lost, cohort_rows
    FROM absent
)
SELECT step, lost, 100 * lost / nullif(cohort_rows, 0) AS pct, cohort_rows FROM steps
