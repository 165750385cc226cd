"""Structured Streaming jobs: files are staged and loaded as they land."""
