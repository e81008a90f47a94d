"""Structured Streaming jobs that read from landing folders. Late data is never dropped."""
