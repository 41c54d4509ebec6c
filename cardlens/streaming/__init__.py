"""Structured Streaming jobs: inbox and archive ingest, running class counts."""
