"""Scalar expression helpers, all evaluated in the JVM.

Functions with the `_sql` suffix take and return Spark SQL strings. They are used to generate
expressions from record schemas and to build view definitions, which must be SQL text.
"""
