"""Scalar functions that take column names and return a native Spark expression."""
