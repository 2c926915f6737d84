"""Column expressions composed of Spark's built-in functions.

The longer ones take column names and are written in SQL. A SQL expression takes one JVM call, whereas
the Column API needs a dozen calls per operator.
"""
