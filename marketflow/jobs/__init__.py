"""Batch jobs and multi-stage pipelines that write to topics and stored tables."""
