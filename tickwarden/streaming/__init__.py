"""Structured Streaming jobs. Each start function returns the running query."""
