"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables listed in :mod:`pagetide.schemas`. Plans write any output to
a new directory under ``spark.checkpoint.dir`` and never modify their inputs. Each ``*_sql`` module
defines the DuckDB reference queries that the tests use to validate the matching plan module.
"""
