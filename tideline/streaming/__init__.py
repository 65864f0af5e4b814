"""Continuous jobs on Structured Streaming.

Each job reads a table folder as a stream of arriving Parquet files, keeps
its progress in a checkpoint folder, and writes result tables.  ``run_*``
functions process everything available and stop (``availableNow``), which
is how a scheduled job or a test drives them; production deployments pass
their own trigger.
"""
