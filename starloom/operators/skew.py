"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) detects skewed partitions by size in bytes. Duplicate rows compress to almost nothing,
so it misses partitions that are full of them. This module detects skew by row count instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime.session import get_shuffle_partitions
from starloom.runtime.sizes import estimate_size_bytes

# Approximate sample size, and the minimum number of occurrences in the sample for a key to be considered hot.
SAMPLE_BYTES = 2**19
MIN_OCCURRENCES = 20

# Limit on hot values per key column. Less frequent values are joined without salting and left to AQE.
MAX_HOT_KEYS = 100


class HotKeyProfile:
    """Hot values of a stored table's join ``keys``, computed lazily for all keys in a single scan."""

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = rows
        self._keys = list(dict.fromkeys(keys))

    @cached_property
    def hot(self) -> dict[str, list]:
        """Map each key column to its values, including null, that have more rows than an average shuffle partition."""
        fraction = min(1.0, SAMPLE_BYTES / max(1, estimate_size_bytes(self.rows)))
        sample = self.rows.select(self._keys).sample(fraction, seed=0)
        grouping_key = F.coalesce(
            *(F.when(F.grouping(key) == 0, key) for key in self._keys)
        ).alias("_key")
        groups = sample.groupingSets([[], *([key] for key in self._keys)], *self._keys)
        counts = groups.agg(F.count("*").alias("_rows"), grouping_key)
        top = counts.orderBy(F.isnotnull("_key"), F.desc("_rows")).take(
            1 + MAX_HOT_KEYS * len(self._keys)
        )
        threshold = max(
            MIN_OCCURRENCES,
            (
                top[0]["_rows"] / get_shuffle_partitions(self.rows.sparkSession)
                if top
                else 0
            ),
        )
        frequent = [row for row in top if row["_rows"] >= threshold]
        return {
            key: [row[key] for row in frequent if row["_key"] == key]
            for key in self._keys
        }


def find_hot_keys(rows: DataFrame | HotKeyProfile, key: str) -> list:
    """Return the hot values of ``key``. A plain DataFrame is scanned for that column only."""
    return (rows if isinstance(rows, HotKeyProfile) else HotKeyProfile(rows, key)).hot[
        key
    ]


def salted_join(
    rows: DataFrame, members: DataFrame, key: str, how: str, hot: list
) -> DataFrame:
    """Join on ``key``, salting rows with ``hot`` keys and replicating the matching ``members`` for every salt value.

    The result does not depend on which keys are listed as hot. The salt is derived from the source partition id,
    which, unlike a random salt, is stable across task retries.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = F.col(key).isin(hot)
    salt = F.when(
        is_hot | F.isnull(key), F.pmod(F.spark_partition_id(), num_salts)
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_members = members.withColumn("_salt", all_salts)
    return (
        rows.withColumn("_salt", salt)
        .join(salted_members, [key, "_salt"], how)
        .drop("_salt")
    )
