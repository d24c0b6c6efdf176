"""Structured Streaming versions of the result ingestion jobs."""
