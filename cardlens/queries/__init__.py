"""Predefined queries over a folder of input tables. Each takes ``(spark, data_dir)``.

Queries that write output use a new folder under ``spark.checkpoint.dir``. A constant ending in
``_SQL`` is a DuckDB reference implementation of the query above it and is not designed to
scale; the tests compare the two results.
"""
