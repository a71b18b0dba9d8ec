"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to scratch space; call the job directly to keep it. Queries that can be expressed
in SQL have a matching ``<NAME>_SQL`` constant in DuckDB's dialect, which the tests use as a reference implementation.
"""
