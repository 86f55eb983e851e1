SELECT (SELECT count(*) FROM tracked_accounts) AS tracked_participants,
    (SELECT max(created) FROM tracked_accounts) AS newest_account,
    (SELECT count(*) FROM tracked_accounts WHERE new_opt_out) AS new_opt_outs,
    (SELECT count(*) FROM eligible_participants) AS sharing_participants,
    (SELECT count(*) FROM expected_assessments) AS expected_rows,
    (SELECT count(*) FROM delivered_uploads) AS parent_records,
    (SELECT count(*) FROM study_view_keys) AS view_records,
    (SELECT count(*) FROM parquet_keys) AS parquet_records,
    (SELECT count(*) FROM score_keys) AS score_records,
    (SELECT count(*) FROM ledger_build WHERE user_id IS NOT NULL OR in_parent = 1) AS reconciled_rows,
    (SELECT count(*) FROM ledger_build) AS ledger_rows
