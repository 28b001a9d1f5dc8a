"""Watermark and late-event queries, with their reference SQL."""
