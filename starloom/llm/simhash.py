"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance.

Fingerprints are deduplicated before the search, so a group of exact copies costs the same as a single document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.pigeonring import find_spanning_edges
from starloom.llm.ragged import offsets_to_parent_indices
from starloom.llm.words import TokenizedTexts, hash_strings
from starloom.llm.workers import prepare, make_text_udf
from starloom.operators.components import connected_components
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the hashes in each list. Bits are counted one byte at a time."""
    bin_offsets = offsets_to_parent_indices(offsets) * 256
    lengths = np.diff(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(lengths)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > lengths[:, None], axis=1, bitorder="little"
        )
        .view("<u8")
        .ravel()
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    starts, offsets = words.windows(shingle)
    shingles = pc.binary_join_element_wise(
        *(words.flat.take(starts + step) for step in range(shingle)), " "
    )
    fingerprints = _majority_bits(hash_strings(shingles), offsets)
    is_short = (words.counts > 0) & (words.counts < shingle)
    fingerprints[is_short] = hash_strings(
        words.where(np.repeat(is_short, words.counts)).joined().filter(is_short)
    )
    return pa.array(fingerprints.view(np.int64))


def _fingerprint_column(shingle: int) -> Column:
    return make_text_udf(
        partial(_compute_fingerprints, shingle=shingle), "long", 2**19
    )("text").alias("fingerprint")


def _cluster_fingerprints(
    fingerprinted: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id_col`` (``least``) and its connected ``component``."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(id_col).alias("least")),
        "fingerprint-classes",
    )
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    return distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` as a long, and its ``component_id``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's ``shingle``-word
    shingles, after ASCII lowercasing; a shorter text is a single shingle. Fingerprints within Hamming distance
    ``max_distance`` are connected, and ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null and empty texts have fingerprint zero and so form one group; long texts are not truncated. Duplicate rows
    and IDs are all returned, each grouped by its own text. Null IDs are linked as usual, but ``component_id`` is
    null only if every ID in the group is null. Empty input gives empty output, and other columns are ignored.
    """
    prepare(docs.sparkSession)
    fingerprinted = materialize(
        docs.select("doc_id", _fingerprint_column(shingle)), "fingerprints"
    )
    clusters = _cluster_fingerprints(fingerprinted, "doc_id", max_distance)
    component_ids = clusters.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    component_map = lookup(clusters, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup(
        fingerprinted, component_map, "fingerprint", origin=fingerprinted
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text;
    among rows with the same ID and text, an arbitrary one is kept.
    """
    prepare(docs.sparkSession)
    key_cols = {
        "unnumbered": F.isnull("doc_id"),
        "number": F.zeroifnull("doc_id"),
        "content": F.xxhash64("text"),
    }
    fingerprinted = docs.select(
        F.struct(*alias_columns(**key_cols)).alias("identity"),
        _fingerprint_column(shingle),
    )
    clusters = _cluster_fingerprints(
        materialize(fingerprinted, "fingerprints"), "identity", max_distance
    )
    canonical_keys = (
        clusters.groupBy("component")
        .agg(F.min("least").alias("keeper"))
        .select("keeper.*")
    )
    distinct_docs = docs.select(
        *alias_columns(**key_cols), F.struct("*").alias("row")
    ).dropDuplicates(list(key_cols))
    return distinct_docs.join(canonical_keys, list(key_cols)).select("row.*")
