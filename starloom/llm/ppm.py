"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

A context seen T times with D distinct next bytes assigns probability c / (T + D) to a byte seen c times. With
probability D / (T + D) it escapes to the context one byte shorter, excluding the bytes it has already seen. After
escaping the empty context, the distribution is uniform over all bytes not yet excluded.

The trie is a table with one row per context and one per edge (a context plus the next byte). Exclusion only rescales
the shorter context's probabilities, so it is folded into the escape. Row weights are chosen so that a byte's log
probability is the sum of the weights of its contexts and edges present in the trie. The sum is order-independent and
can be distributed, so the trie never has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.ragged import (
    get_bytes_and_offsets,
    factorize,
    concat_ranges,
    segment_sum,
)
from starloom.llm.weights import FrequentKeyTable, count_deferred_keys
from starloom.runtime.scratch import materialize

ALPHABET_SIZE = 256
MAX_ORDER = 6

# This byte never occurs in UTF-8, so it serves as the end-of-text marker and as left padding for contexts.
BOUNDARY_BYTE = 0xFF


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-packed n-grams (each byte or end marker after ``order`` context bytes) and per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(7, BOUNDARY_BYTE, np.uint8), symbols])
    mask = (1 << 8 * (order + 1)) - 1
    ngrams = np.ndarray(len(symbols), ">i8", padded, strides=(1,)) & mask
    prefix_lengths = np.minimum(np.diff(offsets), order)
    ngrams[concat_ranges(offsets[:-1], prefix_lengths)] |= (
        -ALPHABET_SIZE
        << 8 * concat_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
    ) & mask
    return ngrams, offsets


def _path_keys(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield each n-gram's edge and context keys, longest first. Keys have a leading 1 bit; contexts are negated."""
    for length in range(order + 1, 0, -1):
        marker = 1 << 8 * length
        edge_keys = ngrams & (marker - 1) | marker
        yield edge_keys
        yield -(edge_keys >> 8)


def build_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Build the trie (``key``, ``count``, ``weight``, and ``log_p`` for edges) from each n-gram ``key``'s ``count``."""
    marker = F.explode(
        F.array(
            *(F.lit(1 << 8 * length).cast("long") for length in range(1, order + 2))
        )
    )
    context_window = Window.partitionBy("context")
    edges = (
        ngram_counts.select("*", marker.alias("marker"))
        .groupBy("marker", F.expr("key % marker + marker AS key"))
        .agg(F.sum("count").alias("count"))
        .withColumn("context", F.shiftright("key", 8))
        .withColumn("mass", F.sum(F.col("count") + 1).over(context_window))
    )
    edges = materialize(edges, "trie-edges")

    suffixes = edges.selectExpr(
        "key AS suffix", "count AS suffix_count", "mass AS suffix_mass"
    )
    edges_with_suffix = (
        edges.withColumn("suffix", F.expr("key % (marker >> 8) + (marker >> 8)"))
        .join(suffixes, "suffix", "left")
        .fillna({"suffix_count": 1, "suffix_mass": ALPHABET_SIZE})
    )
    remaining_probability = (
        F.col("suffix_mass") - F.sum("suffix_count").over(context_window)
    ) / F.col("suffix_mass")
    scored_edges = edges_with_suffix.select(
        "*",
        F.log10(
            F.count("*").over(context_window) / F.col("mass") / remaining_probability
        ).alias("log_escape"),
        F.expr("log10(count / mass) AS log_p"),
    )
    # An edge's weight cancels its context's escape term and the contributions of all shorter contexts.
    edge_weight = "log_p - log_escape - log10(suffix_count / suffix_mass) AS weight"
    contexts = scored_edges.selectExpr(
        "-context AS key", "mass AS count", "log_escape AS weight", "0D AS log_p"
    ).distinct()
    return materialize(
        scored_edges.selectExpr("key", "count", edge_weight, "log_p").unionByName(
            contexts
        ),
        "trie",
    )


def score_texts(
    texts: pa.Array, frequent_keys: FrequentKeyTable, order: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's partial log10 probability from ``frequent_keys``, and the keys deferred for later lookup."""
    ngrams, offsets = extract_byte_ngrams(texts, order)
    unique_ngrams, inverse_indices = factorize(ngrams)
    log_p = frequent_keys.find(
        next(_path_keys(unique_ngrams.to_numpy(), order)), "log_p"
    )[inverse_indices]

    misses = np.flatnonzero(np.isnan(log_p))
    text_indices = np.searchsorted(offsets, misses, side="right") - 1
    log_p[misses] = -math.log10(ALPHABET_SIZE)
    deferred_text_indices, deferred_keys = [], []
    for keys in _path_keys(ngrams[misses], order):
        weights = frequent_keys.find(keys)
        log_p[misses] += np.nan_to_num(weights)
        deferred_text_indices.append(text_indices[np.isnan(weights)])
        deferred_keys.append(keys[np.isnan(weights)])
    return segment_sum(log_p, offsets), count_deferred_keys(
        np.concatenate(deferred_text_indices), np.concatenate(deferred_keys), len(texts)
    )
