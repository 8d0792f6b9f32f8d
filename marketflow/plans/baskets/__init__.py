"""Queries for market basket analysis."""
