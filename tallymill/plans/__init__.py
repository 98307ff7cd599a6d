"""Predefined queries over a data directory containing one ``<name>.parquet`` per table.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can
be expressed in plain SQL have an equivalent ``*_SQL`` constant in DuckDB's dialect, and the tests
compare the two results. Queries that write output use a new directory in the shared workspace.
"""
