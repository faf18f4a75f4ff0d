"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output also take ``out_dir``. Each module has a matching ``<module>_sql`` with DuckDB reference
queries that the tests use to verify its results.
"""
