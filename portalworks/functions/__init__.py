"""Column transformations written as Spark SQL expressions.

These functions take and return SQL expression strings, ready for ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. This sends a hundred typed columns to the JVM in a single call, and
an expression is written the same way inside a lambda as at the top level of a query. All expressions
use only built-in functions, never raise on bad data, and are independent of the session time zone.
"""
