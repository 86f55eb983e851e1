"""Data quality checks for raw source data that would break or distort a ledger build, or be silently dropped."""
