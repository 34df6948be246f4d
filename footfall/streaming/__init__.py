"""Structured Streaming versions of the log ingest and counting jobs."""
