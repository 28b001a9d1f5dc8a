"""Leaderboard and standings queries, with their reference SQL."""
