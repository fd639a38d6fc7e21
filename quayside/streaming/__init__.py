"""Structured Streaming jobs: message ingest, latest-state maintenance, position landing."""
