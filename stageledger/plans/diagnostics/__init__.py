"""Diagnostics for missing data: affected stages, onset and associated conditions."""
