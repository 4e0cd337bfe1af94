"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. If a query can be expressed in plain
SQL, the adjacent ``*_sql`` module contains a DuckDB reference implementation, and the tests compare
the two results.
"""
