"""Build the completion ledger by reconciling expected work with the records in each stage."""
