"""Spark SQL expression builders using built-in functions. Invalid input yields null, never an error.

The builders take and return SQL strings for use in ``selectExpr``, ``where`` and ``expr``. A string
needs one JVM call whereas a ``Column`` tree needs dozens, which matters when the plan is rebuilt
for every one-second micro-batch. Values are interpolated only through ``sqltext.literal``.
"""
