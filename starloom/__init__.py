"""Starloom: star schemas, a conformed warehouse, data marts and data-quality governance on Spark."""

__version__ = "0.1.0"
