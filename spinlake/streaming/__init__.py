"""Structured Streaming jobs: lake ingestion and live tables that are continuously updated from the topic."""
