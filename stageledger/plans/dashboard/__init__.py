"""Datasets for each panel of the completion dashboard, computed from a typed ledger."""
