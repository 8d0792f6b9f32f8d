"""Queries for broker time series metrics."""
