"""Predefined queries over a directory of game tables, each called as ``query(spark, data_dir)``.

Unless documented otherwise, events with missing fields are ignored, duplicate deliveries are all
counted, and sums are exact. Queries that run a full job write its output to a scratch directory.
"""
