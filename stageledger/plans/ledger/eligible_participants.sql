SELECT user_id, study_id, external_id FROM tracked_accounts ANTI JOIN deny_list USING (user_id) WHERE NOT new_opt_out
