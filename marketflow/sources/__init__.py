"""Data sources and storage: input files, topics and stored tables."""
