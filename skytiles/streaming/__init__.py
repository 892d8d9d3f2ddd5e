"""Structured Streaming jobs: rows into a saved layout, running block counts, landing-file ingest."""
