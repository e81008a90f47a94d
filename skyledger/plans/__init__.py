"""Predefined queries that take ``(spark, data_dir)``, where ``data_dir`` holds the seven input tables.

Plans never modify the input directory; any output is written to a new scratch directory. The ``*_sql``
modules define equivalent DuckDB queries, and the tests compare the results.
"""
