"""Structured Streaming jobs that incrementally update tables as feed rows and revisions arrive."""
