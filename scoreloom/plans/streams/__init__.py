"""Streaming job queries, each paired with its reference SQL."""
