"""Spark SQL expression builders.

Each builder takes column names or SQL expressions and returns a SQL string for `selectExpr`, `where` or `expr`.
The expressions use only built-in functions and are independent of the session time zone and ANSI mode.
"""
