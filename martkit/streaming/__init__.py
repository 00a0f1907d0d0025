"""Incremental loads through Structured Streaming."""
