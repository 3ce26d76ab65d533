"""Structured Streaming jobs: silver ingestion and archive expansion as files land."""
