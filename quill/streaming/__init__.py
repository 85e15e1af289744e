"""Structured Streaming jobs: current page records, daily fetch counts, streaming kNN."""
