"""Structured Streaming jobs: feed ingestion, running lookups, upserts and windowed counts."""
