"""Listening analytics for a music service on Spark: ingestion, data marts, quality checks and recommendations."""

__version__ = "0.1.0"
