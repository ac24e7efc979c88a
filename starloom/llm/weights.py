"""Sum key weights per document using a weight table of any size.

The most frequent keys, up to a configurable limit, are broadcast for a map-side lookup. The remaining keys are
resolved with a join. This covers every key while keeping out of the join the hot keys that would skew it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.ragged import to_list_array, to_struct_array, lengths_to_offsets
from starloom.operators.lookups import lookup

DEFERRED_KEYS_SCHEMA = "array<struct<key: long, times: long>>"


@dataclass(frozen=True)
class FrequentKeyTable:
    """In-memory lookup table of the most frequent keys, stored as column arrays sorted by ``key``."""

    columns: dict[str, np.ndarray]

    def find(self, keys: np.ndarray, column: str = "weight") -> np.ndarray:
        """Look up ``column`` for each key, returning NaN for missing keys."""
        sorted_keys = self.columns["key"]
        if not len(sorted_keys):
            return np.full(len(keys), np.nan)
        indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        return np.where(
            sorted_keys[indices] == keys, self.columns[column][indices], np.nan
        )


def count_deferred_keys(
    doc_indices: np.ndarray, keys: np.ndarray, num_docs: int
) -> pa.ListArray:
    """Count the keys that missed the broadcast lookup, returning distinct (``key``, ``times``) entries per document."""
    grouped = pa.table({"owner": doc_indices, "key": keys}).group_by(
        ["owner", "key"], use_threads=False
    )
    key_counts = grouped.aggregate([([], "count_all")]).sort_by("owner")
    entries = to_struct_array(
        key=key_counts["key"].to_numpy(), times=key_counts["count_all"].to_numpy()
    )
    return to_list_array(
        entries,
        lengths_to_offsets(
            np.bincount(key_counts["owner"].to_numpy(), minlength=num_docs)
        ),
    )


@dataclass(frozen=True)
class WeightTable:
    """A stored (``key``, ``count``, ``weight``) table, split into a broadcast ``head`` and a distributed ``tail``."""

    head: Broadcast
    tail: DataFrame

    @classmethod
    def divide(cls, table: DataFrame, max_head_rows: int) -> WeightTable:
        """Split at the lowest power-of-two count threshold that puts at most ``max_head_rows`` keys in the head."""
        count_bucket = F.floor(F.log2("count"))
        min_head_bucket, cumulative_rows = 64, 0
        for bucket, num_keys in sorted(
            table.groupBy(count_bucket).count().collect(), reverse=True
        ):
            if (cumulative_rows := cumulative_rows + num_keys) > max_head_rows:
                break
            min_head_bucket = bucket
        frequent_rows = (
            table.where(count_bucket >= min_head_bucket)
            .drop("count")
            .toArrow()
            .sort_by("key")
        )
        head = FrequentKeyTable(
            {
                name: frequent_rows[name].to_numpy()
                for name in frequent_rows.column_names
            }
        )
        return cls(
            table.sparkSession.sparkContext.broadcast(head),
            table.where(count_bucket < min_head_bucket),
        )

    def tail_sums(self, df: DataFrame, id_col: str, keys_col: str) -> DataFrame:
        """Join deferred keys to the tail. Return the occurrences ``found`` and total ``weight`` per id with a match."""
        matched = lookup(
            df.select(id_col, F.inline(keys_col)), self.tail, "key", "inner"
        )
        return matched.groupBy(id_col).agg(
            F.sum("times").alias("found"), F.expr("sum(times * weight) AS weight")
        )
