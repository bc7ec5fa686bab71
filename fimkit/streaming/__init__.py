"""Structured Streaming jobs: basket ingest, running and daily counts, event encoding."""
