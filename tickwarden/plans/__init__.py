"""Batch jobs: each takes table locations, applies the operators and writes tables."""
