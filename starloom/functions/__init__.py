"""Scalar and aggregate functions. Each builds a native Spark expression; none runs Python on the executors."""
