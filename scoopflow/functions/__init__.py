"""Column-level helper functions.

Most take and return Spark SQL strings, so they can be nested inside lambda expressions and an
entire rule is sent to the JVM in one call. The few backed by Arrow UDFs return a ``Column``.
"""
