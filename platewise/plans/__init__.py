"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables or files use a new directory under ``spark.checkpoint.dir`` unless an
``output`` directory is given. Queries that can be expressed in SQL have a DuckDB statement of the
same name in their package, and the tests compare the two results.
"""
