"""Batch jobs that write to storage. Each takes input DataFrames and output locations."""
