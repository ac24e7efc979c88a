"""Substring deduplication: remove passages that also appear in an earlier document.

Every fixed-length word n-gram gets two Rabin-Karp hashes. One assigns it to a bucket, and the other identifies it
within that bucket. An n-gram is therefore compared only with the few million others in its bucket, and its
collision probability stays near 1e-13 regardless of corpus size.

N-grams are shuffled in packed blocks, at just over eight bytes each. Each input batch emits an n-gram once, for its
earliest document, and marks later documents as duplicates map-side, so a passage in every document causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.blocks import BLOCK_SCHEMA, HashEntries, BucketShuffle
from starloom.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    factorize,
    offsets_to_parent_indices,
)
from starloom.llm.words import TokenizedTexts, rolling_hashes
from starloom.llm.workers import map_chunks, prepare, make_text_udf
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize

# Approximate number of bytes of input text per n-gram bucket.
BUCKET_BYTES = 2**23

# Arbitrary odd multipliers: the bases of the two rolling hashes, and one for hashing document IDs.
_IDENTITY_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95
_SCATTER = np.uint64(0xBF58476D1CE4E5B9)

_REMOVAL_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _split_first_and_later_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one occurrence per n-gram in its earliest document, and of all in later documents."""
    distinct, codes = factorize(hashes)
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_later = doc_ids > min_doc_ids[codes]
    earliest = np.empty(len(distinct), np.int64)
    earliest[codes[~is_later]] = np.flatnonzero(~is_later)
    return earliest, np.flatnonzero(is_later)


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) % num_buckets).view(np.int64)


def _build_duplicate_entries(
    hashes: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> HashEntries:
    """Build one entry per document and known duplicate n-gram, bucketed by document ID.

    Document buckets are numbered after the n-gram buckets.
    """
    doc_hashes = doc_ids.view(np.uint64) * _SCATTER
    unique_indices = np.sort(
        np.unique(hashes.view(np.uint64) + doc_hashes, return_index=True)[1]
    )
    return HashEntries(
        num_buckets + _hash_to_bucket(doc_hashes[unique_indices], num_buckets),
        hashes[unique_indices],
        doc_ids[unique_indices],
    )


def _build_ngram_entries(
    docs: pa.RecordBatch, width: int, num_buckets: int
) -> HashEntries:
    words = TokenizedTexts.split(docs["text"])
    word_hashes, (starts, offsets) = words.hashes(), words.windows(width)
    hashes = rolling_hashes(word_hashes, starts, width, _IDENTITY_BASE).view(np.int64)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), np.diff(offsets))
    earliest, later = _split_first_and_later_occurrences(hashes, doc_ids)
    ngram_buckets = _hash_to_bucket(
        rolling_hashes(word_hashes, starts[earliest], width, _BUCKET_BASE), num_buckets
    )
    candidates = HashEntries(ngram_buckets, hashes[earliest], doc_ids[earliest])
    return HashEntries(
        *map(
            np.append,
            candidates,
            _build_duplicate_entries(hashes[later], doc_ids[later], num_buckets),
        )
    )


def _find_duplicates_in_bucket(bucket: HashEntries, num_buckets: int) -> HashEntries:
    later = (
        slice(None)
        if bucket.buckets[0] >= num_buckets
        else _split_first_and_later_occurrences(bucket.hashes, bucket.doc_ids)[1]
    )
    return _build_duplicate_entries(
        bucket.hashes[later], bucket.doc_ids[later], num_buckets
    )


def _group_hashes_by_document(blocks: pa.Table) -> pa.Table:
    grouped = pa.table(HashEntries.unpack(blocks)._asdict()).group_by(
        "doc_ids", use_threads=False
    )
    return grouped.aggregate([("hashes", "list")]).rename_columns(
        {"doc_ids": "doc_id", "hashes_list": "hashes"}
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete an action's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_duplicate_ngrams(docs: DataFrame, width: int) -> DataFrame:
    """Return, per ``doc_id``, the ``hashes`` of n-grams that also appear in a document with a smaller ID."""
    spark = docs.sparkSession
    docs_with_id = docs.where(F.isnotnull("doc_id"))
    text_bytes = docs_with_id.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / BUCKET_BYTES)
    )
    shuffle = BucketShuffle(2 * num_buckets)

    def emit_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        return shuffle.send(_build_ngram_entries(batch, width, num_buckets))

    def emit_duplicates(blocks: pa.Table) -> pa.Table:
        return pa.table(
            shuffle.send(
                _find_duplicates_in_bucket(HashEntries.unpack(blocks), num_buckets)
            )
        )

    by_ngram = shuffle.receive(
        map_chunks(docs_with_id, emit_ngrams, BLOCK_SCHEMA, 2**22, 2**14)
    )
    by_document = shuffle.receive(by_ngram.applyInArrow(emit_duplicates, BLOCK_SCHEMA))
    duplicate_hashes = by_document.applyInArrow(
        _group_hashes_by_document, "doc_id long, hashes array<long>"
    )
    with _eager_shuffle_cleanup(spark):
        return materialize(duplicate_hashes, "repeated-windows")


def _remove_duplicate_ngrams(
    texts: pa.Array, repeats: pa.ListArray, width: int
) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    starts, offsets = words.windows(width)
    rows = offsets_to_parent_indices(offsets)
    salts = np.arange(len(texts), dtype=np.uint64) * _SCATTER
    ngram_keys = (
        rolling_hashes(words.hashes(), starts, width, _IDENTITY_BASE) + salts[rows]
    )
    duplicate_keys = repeats.flatten().to_numpy().view(np.uint64) + np.repeat(
        salts, repeats.value_lengths().fill_null(0)
    )
    is_duplicate = pc.is_in(ngram_keys, pa.array(duplicate_keys)).to_numpy(
        zero_copy_only=False
    )
    starts = starts[is_duplicate]
    rows = rows[is_duplicate]

    is_span_start = (np.diff(starts, prepend=0) > width) | (
        np.diff(rows, prepend=-1) > 0
    )
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + width
    rows = rows[is_span_start]
    coverage_deltas = np.zeros(len(words.flat) + 1, np.int8)
    coverage_deltas[span_starts] += 1
    coverage_deltas[span_ends] -= 1
    remaining_words = words.where(np.cumsum(coverage_deltas[:-1]) == 0)
    intervals = to_struct_array(
        start=span_starts - words.bounds[rows], end=span_ends - words.bounds[rows]
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=words.counts - remaining_words.counts,
        removed=to_list_array(
            intervals, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        ),
        text=remaining_words.joined(),
    )


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove from each ``text`` every ``width``-word n-gram that also appears in a document with a smaller ``doc_id``.

    Returns, per input row: ``doc_id``, ``n_words``, ``n_removed``, the merged ``removed`` intervals (word
    positions, end exclusive) and the remaining ``text``, with words joined by single spaces.

    Duplicates are detected on the original input, and repeats within a single document are kept. Null or empty
    text has no words and produces an empty string; long texts are not truncated. Rows with the same ID are all
    returned and are not deduplicated against each other. Rows with a null ID are excluded from matching on both
    sides. Empty input gives empty output, and other columns are ignored.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dedup_udf = make_text_udf(
        partial(_remove_duplicate_ngrams, width=width), _REMOVAL_RESULT_SCHEMA
    )
    docs_with_hashes = lookup(docs, _find_duplicate_ngrams(docs, width), "doc_id")
    return docs_with_hashes.select(
        "doc_id", dedup_udf("text", "hashes").alias("cut")
    ).select("doc_id", "cut.*")
