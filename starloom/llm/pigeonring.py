"""Connect 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Based on Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). The bits are split
into a ring of m segments. If two fingerprints differ in at most t bits, there is a starting segment from which every
chain of l consecutive segments has at most l * t / m differences. With m = t + 1, the chain's first segment matches
exactly and its second differs in at most one bit, so three of its four quarters match.

These first two segments form the bucket key (28 bits for t = 3). Within a bucket, longer chains filter the candidate
pairs before the full Hamming check. Oversized buckets are split on additional bits without losing any matches.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize

FINGERPRINT_BITS = 64
MAX_DISTANCE = 7
_QUARTERS = 4
_BUCKET_KEYS = ["start", "mask", "key"]


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _split_bit_segments(max_distance: int) -> list[np.ndarray]:
    return np.array_split(np.arange(FINGERPRINT_BITS), max_distance + 1)


def _with_bucket_key(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _assign_chain_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one bucket per possible prefix of a viable chain."""
    segments = _split_bit_segments(max_distance)
    prefixes = {
        (start, _build_bitmask({*segment, *np.setdiff1d(next_segment, quarter)}))
        for start, (segment, next_segment) in enumerate(
            zip(segments, segments[1:] + segments[:1])
        )
        for quarter in np.array_split(next_segment, _QUARTERS)
    }
    prefixes_sql = ", ".join(
        f"struct({start} AS start, {mask}L AS mask)" for start, mask in sorted(prefixes)
    )
    return _with_bucket_key(
        fingerprints.selectExpr("fingerprint", f"inline(array({prefixes_sql}))")
    )


def _split_buckets(df: DataFrame, max_distance: int, level: int) -> DataFrame:
    """Split buckets on ``max_distance + 1`` disjoint sets of bits. Any matching pair agrees on at least one set."""
    shuffled_bits = random.Random(level).sample(
        range(FINGERPRINT_BITS), FINGERPRINT_BITS
    )
    masks_sql = ", ".join(
        f"mask | {_build_bitmask(bits)}L"
        for bits in np.array_split(shuffled_bits, max_distance + 1)
    )
    return _with_bucket_key(
        df.selectExpr(
            "fingerprint", "start", f"explode(array({masks_sql})) AS mask"
        ).distinct()
    )


def _limit_bucket_sizes(
    df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    bounded_dfs = []
    for level in count():
        bucket_sizes = df.groupBy(_BUCKET_KEYS).count()
        oversized = materialize(
            bucket_sizes.where(F.col("count") > max_bucket_size).select(_BUCKET_KEYS),
            "crowded-buckets",
        )
        if oversized.isEmpty():
            return union_all([*bounded_dfs, df])
        bounded_dfs.append(lookup(df, oversized, _BUCKET_KEYS, "left_anti"))
        df = materialize(
            _split_buckets(
                lookup(df, oversized, _BUCKET_KEYS, "left_semi"), max_distance, level
            ),
            "split-buckets",
        )


def has_viable_chain(
    diff_bits: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of XORed pairs for which every proper chain from ``starts`` is within its distance bound."""
    segment_masks = np.array(
        [_build_bitmask(bits) for bits in _split_bit_segments(max_distance)]
    ).view(np.uint64)
    candidates = np.arange(len(diff_bits))
    distances = np.zeros(len(diff_bits), np.uint8)
    for length in range(1, len(segment_masks)):
        distances += np.bitwise_count(
            diff_bits[candidates]
            & np.roll(segment_masks, 1 - length)[starts[candidates]]
        )
        is_viable = distances <= length * max_distance // len(segment_masks)
        candidates = candidates[is_viable]
        distances = distances[is_viable]
    return candidates


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, every node points directly to its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _build_spanning_forest(
    fingerprints: np.ndarray,
    starts: np.ndarray,
    is_bucket_start: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Build a spanning forest of the matches within complete buckets, with at most one edge per fingerprint."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    is_bucket_start = np.append(is_bucket_start, True)
    for offset in count(1):
        left = left[~is_bucket_start[left + offset]]
        if not len(left):
            break
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        candidates = has_viable_chain(diff_bits, starts[left], max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_sets(roots, node_indices[matches], node_indices[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"one": nodes[roots[non_roots]], "other": nodes[non_roots]})


def _find_edges_in_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket. Each batch's last bucket is buffered, as it may continue in the next."""
    buffered_rows = np.empty((1 + len(_BUCKET_KEYS), 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEYS)],
            ]
        )
        is_bucket_start = np.append(True, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0))
        last_start = np.flatnonzero(is_bucket_start)[-1]
        yield _build_spanning_forest(
            rows[0, :last_start],
            rows[1, :last_start],
            is_bucket_start[:last_start],
            max_distance,
        )
        buffered_rows = rows[:, last_start:]
    yield _build_spanning_forest(
        buffered_rows[0],
        buffered_rows[1],
        np.zeros(buffered_rows.shape[1], bool),
        max_distance,
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 2048
) -> DataFrame:
    """Return spanning edges (``one``, ``other``) between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``. No bucket yields more edges
    than it has members, and buckets larger than ``max_bucket_size`` are split first.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    return (
        _limit_bucket_sizes(
            _assign_chain_buckets(fingerprints, max_distance),
            max_distance,
            max_bucket_size,
        )
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(
            partial(_find_edges_in_partition, max_distance=max_distance),
            "one long, other long",
        )
    )
