"""Structured Streaming jobs: lake ingestion of arriving files, and hourly revenue."""
