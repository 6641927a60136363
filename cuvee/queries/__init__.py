"""Predefined reports and jobs that run on a directory of the project's tables.

Each is a function of `(spark, data_dir)` that returns a DataFrame. The directory is read-only: jobs
that write tables, runs or models use a new warehouse in the shared directory. Each module has a
companion `_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""
