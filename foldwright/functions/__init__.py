"""Row-level helpers that take and return Spark SQL expressions.

They use SQL strings rather than ``Column`` objects for two reasons: fitted features are serializable
and readable, and a projection of hundreds of features takes one JVM call instead of tens of
thousands. Wrap a result in ``pyspark.sql.functions.expr`` to get a ``Column``.
"""
