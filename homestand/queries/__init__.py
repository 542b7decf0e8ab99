"""Predefined queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Where a query can be expressed in plain SQL, a constant next to it holds the DuckDB equivalent, and the
tests check that the results match.
"""
