"""Restartable Structured Streaming jobs that incrementally update topics and stored tables."""
