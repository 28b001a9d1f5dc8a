"""Structured Streaming jobs. Each takes a streaming DataFrame and a dedicated directory."""
