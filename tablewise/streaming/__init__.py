"""Structured Streaming jobs: restartable feed ingestion and model scoring."""
