"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Each operator reads only the columns listed in its docstring. Extra columns have no effect, regardless of their names.
Nothing else in the library imports this package.
"""
