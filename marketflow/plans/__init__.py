"""Predefined queries over a directory of marketplace tables, with one package per domain.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a new
directory under ``spark.checkpoint.dir`` and return the output written there. A ``.sql`` file named
after a query is an independent DuckDB reference implementation; the tests compare the two results.
"""
