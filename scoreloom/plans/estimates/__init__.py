"""Queries for estimates and forecasts."""
