SELECT * FROM typed_cells
WHERE snapshot_version = (SELECT max(snapshot_version) FROM ledger_snapshots)
    AND assessment_id IS DISTINCT FROM 'fnamea'
