"""Scalar expression helpers.

These take and return Spark SQL expression strings, so an entire expression is sent to the JVM in
one call. Building the same expression with Column operators takes several calls per node.
"""
