"""Multi-step jobs: ingest and verify, summaries and the report, complete analysis."""
