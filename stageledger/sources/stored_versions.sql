SELECT DISTINCT snapshot_version FROM ledger_snapshots WHERE snapshot_version >= 7
