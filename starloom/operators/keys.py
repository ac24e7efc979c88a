"""Surrogate key generation without a single-partition global sort."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime.session import get_shuffle_partitions
from starloom.runtime.sizes import estimate_size_bytes

# Minimum target rows per range, and the estimated input size at or below which the row count is skipped.
MIN_ROWS_PER_RANGE = 25_000
DEFAULT_SIZE_BYTES = 2**20
_SAMPLES_PER_RANGE = 50

# Stride between the first ids that ``monotonically_increasing_id`` assigns to consecutive partitions.
_IDS_PER_PARTITION = 2**33


def _sample_range_boundaries(
    df: DataFrame, range_col: str, size: int | None
) -> list[float]:
    """Return boundaries that split ``df`` into roughly equal ranges, at most one range per shuffle partition.

    Boundaries only affect partition balance, so a sample is sufficient. Values are compared as doubles to match
    ``Bucketizer``, so ids that are equal at double precision fall in the same range.
    """
    if size is None:
        size = df.count() if estimate_size_bytes(df) > DEFAULT_SIZE_BYTES else 0
    num_ranges = min(
        get_shuffle_partitions(df.sparkSession), size // MIN_ROWS_PER_RANGE
    )
    if num_ranges < 2:
        return []
    sample = df.select(F.col(range_col).cast("double")).sample(
        num_ranges * _SAMPLES_PER_RANGE / size, seed=0
    )
    sampled_values = sorted(value for (value,) in sample.collect())
    return sorted(
        {
            sampled_values[len(sampled_values) * index // num_ranges]
            for index in range(1, num_ranges)
        }
    )


def with_sequence(
    df: DataFrame,
    key: str,
    order_by: list[str],
    first: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Add a gapless sequence column ``key``, starting at ``first`` and ordered by ``order_by``.

    The first ``order_by`` column is used for range partitioning and must be numeric, non-null and nearly unique.
    Each range is sorted and numbered by one task, offset by the row count of the preceding ranges. Boundaries and
    offsets are literals in the plan, so task and stage retries assign the same keys.

    ``df`` is counted unless ``size`` is given, and evaluated twice more for the range column, so materialize it if
    it is expensive to compute. ``size`` only affects partition balance, never the keys.
    """
    if boundaries := _sample_range_boundaries(df, order_by[0], size):
        splits = [-math.inf, *boundaries, math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=order_by[0], outputCol="_range"
        ).transform(df)
        range_counts = dict(bucketed_df.groupBy("_range").count().collect())
    else:
        bucketed_df, range_counts = df.withColumn("_range", F.lit(0)), {}

    first_keys = accumulate(
        (range_counts.get(index, 0) for index in range(len(boundaries))), initial=first
    )
    offsets = [
        first_key - index * _IDS_PER_PARTITION
        for index, first_key in enumerate(first_keys)
    ]
    range_id = F.col("_range").cast("int")
    # Serialize the offsets as one string, so that thousands of them reach the JVM in a single call.
    range_offset = F.get(
        F.split(F.lit(" ".join(map(str, offsets))), " ").cast("array<bigint>"), range_id
    )
    return (
        bucketed_df.repartitionById(len(offsets), range_id)
        .sortWithinPartitions(*order_by)
        .select(
            (F.monotonically_increasing_id() + range_offset).alias(key), *df.columns
        )
    )
