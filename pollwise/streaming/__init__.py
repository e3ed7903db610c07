"""Structured Streaming jobs: ingestion, running tallies with changelog
publishing, live result tables, alerts and deduplication."""
