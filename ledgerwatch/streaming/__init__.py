"""Structured Streaming jobs: continuous ingest, enrichment, alerts and state upserts."""
