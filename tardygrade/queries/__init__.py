"""Predefined queries over a folder of Parquet tables.

Each public query function takes ``(spark, folder)`` and returns a DataFrame. Queries write only to
scratch storage. Where a query can be expressed in plain SQL, the matching ``_sql`` module provides
a DuckDB reference implementation, and the tests compare their results.
"""
