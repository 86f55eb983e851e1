"""Analyses across stored ledger versions: record recovery, changes and forecasts."""
