"""Queries for the product catalogue."""
