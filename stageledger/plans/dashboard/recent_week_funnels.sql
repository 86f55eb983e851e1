SELECT ((max(week_end) OVER () - week_end) // 7)::INTEGER AS weeks_back, stage, week_end,
    strftime(week_end, 'week ending %d-%b-%Y') AS title, n, pct,
    round_even(pct, 0)::BIGINT || '%' || chr(10) || chr(10) || 'n=' || format('{:,}', n) AS caption
FROM weekly_funnel
QUALIFY weeks_back <= 1
