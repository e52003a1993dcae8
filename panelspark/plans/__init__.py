"""Batch jobs, grouped by subject area. Only these modules and ``streaming`` depend on the feeds' column names.

A job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that publish files or maintain
a store also take an output path, which defaults to a new directory under ``spark.checkpoint.dir``. The
``.sql`` files are DuckDB reference queries that the tests compare job results against.
"""
