"""General-purpose Spark helpers with no market-specific logic.

Row-level helpers take and return Spark SQL expression strings for use with ``selectExpr``, ``where`` and
``expr``. DataFrame-level helpers take and return DataFrames.
"""
