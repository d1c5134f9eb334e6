"""Structured Streaming jobs: incremental ingestion and continuously updated reports."""
