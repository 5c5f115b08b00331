"""Structured Streaming jobs: live ingest, hourly counts, continuity and window profiles."""
