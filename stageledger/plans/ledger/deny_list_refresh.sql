SELECT user_id,
    if(user_id IN (SELECT user_id FROM deny_list), 'known', 'new') AS origin,
    (SELECT greatest(max(created), TIMESTAMP '2023-05-09 18:03:39.567') FROM tracked_accounts) AS next_cutoff
FROM (SELECT user_id FROM deny_list UNION SELECT user_id FROM tracked_accounts WHERE new_opt_out)
