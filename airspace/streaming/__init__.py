"""Structured Streaming jobs: feed ingest, windowed counts and current-state tables."""
