"""Anomaly detectors and summaries learned from data rather than configured by hand."""
