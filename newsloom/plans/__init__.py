"""Ready-to-run queries, each a function that takes a SparkSession and a data directory.

Queries that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module with DuckDB reference
queries, and the tests compare their results.
"""
