"""Structured Streaming jobs: continuous rating-file ingest and running daily product sales."""
