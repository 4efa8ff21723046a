"""Structured Streaming jobs that incrementally update stored results as vote counts arrive."""
