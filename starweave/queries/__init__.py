"""Predefined dataset queries, each a function ``(spark, data_dir) -> DataFrame``.

Queries that wrap a job write its outputs to a new scratch directory. To persist the outputs, call
the job directly with your own paths. The ``*_sql`` modules contain the DuckDB reference queries
that the tests compare results against.
"""
