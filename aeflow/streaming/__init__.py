"""Structured Streaming jobs: release files as they arrive, and running case counts."""
