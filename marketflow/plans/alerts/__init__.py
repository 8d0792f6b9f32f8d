"""Queries for alerts and notifications."""
