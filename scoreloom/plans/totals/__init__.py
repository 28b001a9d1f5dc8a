"""Score aggregation queries, each paired with its reference SQL."""
