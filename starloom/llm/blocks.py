"""Shuffle large numbers of small entries into buckets, packed into blocks of many entries per row.

One Spark row per corpus window would take several times the size of the window itself, so workers pack entries with
the same destination into a single row. When there are too many buckets to fill these blocks, entries are first
shuffled by bucket range and then split into new blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from starloom.runtime.session import get_shuffle_partitions

BLOCK_SCHEMA = "route long, buckets binary, hashes binary, doc_ids binary"

# Approximate upper bound on the number of blocks that a batch of entries is split into.
FAN_OUT = 4096

# Adaptive query execution never splits a groupBy partition, so the task count must scale with the bucket count.
MAX_BUCKETS_PER_TASK = 8


class HashEntries(NamedTuple):
    """Parallel int64 arrays of destination buckets, hashes and the IDs of the documents that contain them."""

    buckets: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def unpack(cls, blocks: pa.Table) -> HashEntries:
        return cls(
            *(
                get_bytes_and_offsets(blocks[name].combine_chunks())[0].view(np.int64)
                for name in cls._fields
            )
        )

    def pack(self, span: int) -> pa.RecordBatch:
        """Pack entries into one row per range of ``span`` buckets, preserving order so repeated IDs compress well."""
        routes = self.buckets // span
        order = np.argsort(
            routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
        )
        route_ids, counts = np.unique(routes[order], return_counts=True)
        packed = {
            name: to_binary_array(values[order], lengths_to_offsets(counts))
            for name, values in self._asdict().items()
        }
        return pa.record_batch({"route": route_ids, **packed})


def _split_blocks(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    return (HashEntries.unpack(pa.table(batch)).pack(span) for batch in batches)


class BucketShuffle:
    """Multi-stage shuffle that routes entries to ``num_buckets`` buckets through successively narrower ranges."""

    def __init__(self, num_buckets: int):
        self._fewest_tasks = math.ceil(num_buckets / MAX_BUCKETS_PER_TASK)
        self._spans = [math.ceil(num_buckets / FAN_OUT)]
        while self._spans[-1] > 1:
            self._spans.append(math.ceil(self._spans[-1] / FAN_OUT))

    def send(self, entries: HashEntries) -> pa.RecordBatch:
        """Pack entries into ``BLOCK_SCHEMA`` rows for the first shuffle stage."""
        return entries.pack(self._spans[0])

    def receive(self, blocks_df: DataFrame) -> GroupedData:
        """Shuffle the blocks from ``send`` and group them by bucket. Buckets are assigned to partitions round-robin."""
        for span in self._spans[1:]:
            rebalanced_df = blocks_df.hint("rebalance", "route").sortWithinPartitions(
                "route"
            )
            blocks_df = rebalanced_df.mapInArrow(
                partial(_split_blocks, span=span), BLOCK_SCHEMA
            )
        num_partitions = max(
            self._fewest_tasks, get_shuffle_partitions(blocks_df.sparkSession)
        )
        return (
            blocks_df.withColumn("route", F.col("route").cast("int"))
            .repartitionById(num_partitions, "route")
            .groupBy("route")
        )
