"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

Queries never modify their input. A query that wraps a job with side effects runs the job on a
copy in a new subdirectory of the shared scratch directory, then reads back and returns its output.

Each module has a companion ``<module>_sql`` that defines the expected results in DuckDB SQL. The
tests compare the two; the library itself never runs that SQL.
"""
