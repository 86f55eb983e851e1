"""The five pipeline stages an assessment result should pass through, identified by their ledger flag columns."""

STAGES = ("was_completed", "in_parent", "in_study_project", "in_parquet", "in_scores")

# Delivery stages store data. Study stages are the subset maintained separately for each study.
DELIVERY_STAGES = STAGES[1:]
STUDY_STAGES = STAGES[2:]

PREVIOUS_STAGE = dict(zip(DELIVERY_STAGES, STAGES))

# Output column names for per-stage counts and percentages, such as n_parquet and pct_parquet.
COUNT_COLUMN = {stage: "n_" + stage.partition("_")[2] for stage in STAGES}
PERCENT_COLUMN = {stage: "pct_" + stage.partition("_")[2] for stage in DELIVERY_STAGES}
