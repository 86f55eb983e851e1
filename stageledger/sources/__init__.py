"""Input readers and atomically committed output storage, so readers never see partial results."""
