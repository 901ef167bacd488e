"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Input data is never modified. A query that runs a job creates a new warehouse in the shared
checkpoint directory, copies in the required tables, and reads its result from that warehouse.
"""
