"""Spark runtime utilities for all jobs: session configuration, shared scratch space and concurrent actions."""
