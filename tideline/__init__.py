"""tideline: event, message and short-text analytics on Spark.

The library turns raw feeds (JSON posts, broker messages with attributes,
delimited device lines) into typed tables, windowed statistics, trending
terms and text analyses.  Every job is a DataFrame plan, so the same code
runs on a laptop session and on a cluster, and most operators also accept
streaming DataFrames.

Layout:
  sources    reading tables and streams
  sinks      typed table appends, keyed merges and log lines
  functions  Column -> Column building blocks (parsing, text, time)
  operators  DataFrame -> DataFrame building blocks (windows, dedup, ...)
  plans      the batch jobs, one function per job
  streaming  the continuous jobs built on Structured Streaming
"""

__version__ = "0.1.0"
