"""Queries that publish, archive and report on orders."""
