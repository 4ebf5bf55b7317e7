"""Structured Streaming jobs that incrementally update tables between releases."""
