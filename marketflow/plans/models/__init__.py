"""Queries that train, save and apply a model."""
