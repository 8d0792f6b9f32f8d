"""Marketplace analytics on Spark: record topics, moderation, offers, search and monitoring."""

__version__ = "0.1.0"
