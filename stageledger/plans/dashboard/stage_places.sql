-- The five stages; `stage_order` indexes a list of a row's flags.
SELECT * FROM (
    VALUES ('was_completed', 1), ('in_parent', 2), ('in_study_project', 3), ('in_parquet', 4), ('in_scores', 5)
) AS stages (stage, stage_order)
