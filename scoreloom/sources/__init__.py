"""Readers for score files and tables, and utilities for replaying a table as a stream."""
