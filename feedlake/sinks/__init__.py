"""Sinks: the idempotent Parquet loader and the SQL catalog of refined tables."""
