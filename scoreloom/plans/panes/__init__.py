"""Queries on reconstructed panes, each paired with its reference SQL."""
