SELECT os_name, app_version, week_end, users,
    round_even(100 * users / sum(users) OVER (PARTITION BY os_name), 0)::INTEGER AS pct
FROM weekly_version_share
WHERE week_end = (SELECT max(week_end) FROM weekly_version_share WHERE share IS NOT NULL)
    AND os_name IN ('Android', 'iPhone OS') AND share > 0
