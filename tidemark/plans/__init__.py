"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds the input tables as ``<name>.parquet``. Queries that write do so under
``output``, by default a new path in the session's shared checkpoint directory, and return the data
read back from it. Each ``*_sql`` module provides reference implementations of the corresponding
module's queries in plain DuckDB SQL, which the tests use to verify the results.
"""
