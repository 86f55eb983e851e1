WITH sizes (panel, row_count) AS (
    SELECT 'completion_funnel', count(*) FROM completion_funnel
    UNION ALL SELECT 'recent_week_funnels', count(*) FROM recent_week_funnels
    UNION ALL SELECT 'last_scored_by_study', count(*) FROM last_scored_by_study
    UNION ALL SELECT 'weekly_availability', count(*) FROM weekly_availability
    UNION ALL SELECT 'snapshot_trend', count(*) FROM snapshot_trend
    UNION ALL SELECT 'loss_waterfall', count(*) FROM loss_waterfall
    UNION ALL SELECT 'missingness_diagnosis', count(*) FROM missingness_diagnosis
    UNION ALL SELECT 'presence_timeline', count(*) FROM presence_timeline
    UNION ALL SELECT 'participant_session_matrix', count(*) FROM participant_session_matrix
    UNION ALL SELECT 'weekly_delay_medians', count(*) FROM weekly_delay_medians
    UNION ALL SELECT 'version_share_matrix', count(*) FROM version_share_matrix
    UNION ALL SELECT 'current_version_mix', count(*) FROM current_version_mix
    UNION ALL SELECT 'monthly_active_users', count(*) FROM monthly_active_users
)
SELECT panel, (SELECT max(snapshot_version) FROM ledger_snapshots) AS snapshot_version, row_count FROM sizes
