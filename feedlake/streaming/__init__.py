"""Incremental refresh of the lake from raw files arriving over time (Structured Streaming)."""
