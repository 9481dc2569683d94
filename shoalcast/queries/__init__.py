"""Predefined queries over a directory of tables.

Each query takes a SparkSession and a data directory, and returns a DataFrame. Queries that write
tables use a new location in the cluster's shared directory. Each module has a `_sql` counterpart
with equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
