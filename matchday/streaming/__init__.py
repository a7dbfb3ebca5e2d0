"""Incremental loading and staging with Structured Streaming."""
