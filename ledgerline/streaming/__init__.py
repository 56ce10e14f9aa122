"""Structured Streaming jobs: settlement, order completion and form ingest."""
