WITH funnel AS (
    SELECT stage, stage_order,
        coalesce(sum([was_completed, in_parent, in_study_project, in_parquet, in_scores][stage_order]), 0)::BIGINT AS n,
        100 * n / nullif(sum(was_completed), 0) AS pct
    FROM stage_places LEFT JOIN snapshot_load ON was_completed IS NOT NULL
    GROUP BY stage, stage_order
)
SELECT *, round_even(pct, 0)::BIGINT || '%' || chr(10) || chr(10) || 'n=' || format('{:,}', n) AS caption FROM funnel
