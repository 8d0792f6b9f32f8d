"""Queries for purchase totals and product offers."""
