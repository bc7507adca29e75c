"""Predefined reports and jobs over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables use a new directory in shared scratch storage. Where a result can be expressed in SQL, a
constant named after the query holds the equivalent DuckDB statement, and the tests compare the
two results.
"""
