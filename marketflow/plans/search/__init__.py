"""Queries for product search and the search log."""
