"""Expression builders that implement the feed's scalar rules with built-in Spark SQL functions.

Each builder takes a SQL expression string, usually a column name, and returns another. The result
can be used in ``selectExpr``, ``where``, ``expr`` or a lambda, and a projection of forty
expressions takes forty JVM calls instead of thousands.
"""
