"""Structured Streaming jobs that incrementally update tables, counts and alerts."""
