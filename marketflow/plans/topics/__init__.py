"""Queries on the raw topic log: validation, audits, mirroring and indexing."""
