WITH filling AS (
    SELECT snapshot_version, column_name, count(cell) AS filled, count(*) AS row_count,
        100 * filled / row_count AS pct_filled
    FROM ledger_snapshots
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, snapshot_version))))
    GROUP BY snapshot_version, column_name
)
SELECT *, lag(pct_filled) OVER (PARTITION BY column_name ORDER BY snapshot_version) AS previous_pct,
    coalesce(abs(pct_filled - previous_pct) > 20, false) AS drifted
FROM filling
