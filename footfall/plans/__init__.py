"""Built-in reports. Each is a function that takes a SparkSession and a directory of Parquet tables.

A report backed by a file-based or streaming job runs it in the shared checkpoint directory and
returns its output. Where a result can be expressed in SQL, a constant next to the function holds
a straightforward DuckDB reference query, and the tests compare the two results.
"""
