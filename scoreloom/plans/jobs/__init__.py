"""Queries that run the standard jobs end to end, with their reference SQL."""
