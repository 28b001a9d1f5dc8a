"""Score line queries, each paired with its reference SQL."""
