"""Batch jobs.  Each function takes input DataFrames and returns the result
DataFrame; ``tideline.jobs`` binds them to the tables in a folder."""
