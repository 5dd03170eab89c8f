"""Structured Streaming jobs that incrementally update tables with exactly-once semantics."""
