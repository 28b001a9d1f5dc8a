"""Queries on persisted totals, each paired with its reference SQL."""
