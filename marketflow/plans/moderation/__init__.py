"""Queries for the stop list and blocked products."""
