"""Structured Streaming jobs: incremental layers, index sync, freshness and search."""
