"""Predefined queries that run each job and report against a directory of input tables.

Each function takes a SparkSession and that directory, and returns a DataFrame of scalar columns. Queries that write
use a new directory under `spark.checkpoint.dir` and return the data read back from it. Where a result can be
expressed in SQL, the corresponding `_sql` module provides a DuckDB reference query as an independent check.
"""
