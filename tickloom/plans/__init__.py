"""Predefined queries over a directory of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write
tables also take ``workspace``, the output directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests
use as a reference for the Spark results.
"""
