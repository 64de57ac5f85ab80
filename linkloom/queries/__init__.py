"""Predefined queries over a data directory. Each function takes ``(spark, data_dir)``.

The directory's tables are listed in ``sources.tables``. Queries that run a job write its outputs
to a scratch directory; call the job directly to keep them. Each ``_SQL`` constant is the DuckDB
equivalent of the function above it, and the tests compare their results.
"""
