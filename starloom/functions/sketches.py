"""HyperLogLog sketches for approximate distinct counts that can be merged without rescanning the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
PRECISION_BITS = 14

MERGE_SALT_BUCKETS = 256


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), PRECISION_BITS
    )


def sketch_merge_salt() -> Column:
    """Return a salt to group by in the first merge stage, so no task receives a sketch from every other task."""
    return F.pmod(F.spark_partition_id(), MERGE_SALT_BUCKETS)
