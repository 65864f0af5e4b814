"""Outputs: typed table appends, versioned keyed tables and log lines."""
