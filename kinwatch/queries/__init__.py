"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

Queries that run a job create a new warehouse under the shared checkpoint folder. To retain the
stored tables or resume a job, call ``kinwatch.plans`` or ``kinwatch.streaming`` with your own
paths. The ``*_sql`` modules provide equivalent DuckDB queries that the tests use as a reference.
"""
