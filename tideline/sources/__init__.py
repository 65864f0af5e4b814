"""Readers for the input tables, as batch or streaming DataFrames."""

from tideline.sources.lines import read_text_lines, values_table
from tideline.sources.tables import read_stream, read_table, table_path

__all__ = ["read_table", "read_stream", "table_path", "read_text_lines", "values_table"]
