"""Named queries that run operators and jobs against a course's data directory.

A query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that depend on thresholds
also take ``rules``. Queries that write output take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

Each ``*_SQL`` constant is a DuckDB reference implementation of the query above it and is not
designed to scale. The tests check that both produce the same result.
"""
