"""Incremental jobs over arriving log files (Structured Streaming, file source)."""
