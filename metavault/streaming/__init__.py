"""Structured Streaming jobs: ingest into a partitioned location and continuously maintained summaries."""
