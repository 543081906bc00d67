"""Data quality and anomaly detection for market ticks and daily bars, on Apache Spark."""

__version__ = "0.2.0"
