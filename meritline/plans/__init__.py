"""Predefined reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables declared in ``meritline.sources.tables``. A report module
``x`` has a companion ``x_sql`` with equivalent DuckDB queries for cross-checking results.
"""
