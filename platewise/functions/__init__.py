"""Builders for native Spark SQL expressions.

Each function takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. Strings are easy to compose and reach the JVM in a single Py4J call.
"""
