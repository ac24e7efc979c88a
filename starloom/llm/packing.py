"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Only the length histogram is collected to the driver. The packing plan built from it numbers the slots for each
length. Chunks of each length are numbered in parallel, and each is assigned the slot with the matching number.
"""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.groups import number_rows_within_groups
from starloom.llm.layouts import PackingLayout, plan_layouts
from starloom.llm.ragged import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from starloom.llm.tokens import CachingTokenizer, worker_encoder
from starloom.llm.workers import prepare, make_text_udf

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def _tokenize_and_chunk(
    texts: pa.Array, tokenizer: CachingTokenizer, end_id: int, capacity: int
) -> pa.ListArray:
    ids, offsets = tokenizer.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    chunks = to_struct_array(
        piece=chunk_indices.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        ids=to_binary_array(ids, lengths_to_offsets(lengths)),
    )
    return to_list_array(chunks, lengths_to_offsets(chunk_counts))


def build_token_chunks(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int = 1024,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, the 0-based chunk index ``piece``, ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. Only documents over the capacity are split, and only their first chunk
    may be short. The tokenizer's JSON file is read on the driver.

    A null or empty text yields just the end token. Null and duplicate ids are passed through, and each row is
    chunked independently. Empty input gives empty output, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = prepare(docs.sparkSession).sparkContext.broadcast(file.read())
    chunk_udf = make_text_udf(
        lambda texts: _tokenize_and_chunk(
            texts, worker_encoder(tokenizer_json.value), end_id, capacity
        ),
        _CHUNKS_SCHEMA,
        2**20,
    )
    # inline_outer stops the optimizer from adding an empty-array filter that would tokenize each text twice.
    return docs.select("doc_id", F.inline_outer(chunk_udf("text")))


def _lookup_slots(
    runs: np.ndarray, lengths: pa.Array, numbers: pa.Array
) -> pa.StructArray:
    """Look up each chunk's slot by its length and row number within that length. ``runs`` must be sorted by length."""
    run_lengths, first_sequence_ids, offsets, repeats, sequence_counts = runs.T
    run_offsets = lengths_to_offsets(repeats * sequence_counts)
    slots = (
        run_offsets[np.searchsorted(run_lengths, lengths.to_numpy())]
        + numbers.to_numpy()
    )
    run_indices = np.searchsorted(run_offsets, slots, side="right") - 1
    sequence_indices, positions = np.divmod(
        slots - run_offsets[run_indices], repeats[run_indices]
    )
    return to_struct_array(
        sequence_id=first_sequence_ids[run_indices] + sequence_indices,
        offset=offsets[run_indices] + positions * run_lengths[run_indices],
    )


def _slot_column(
    layouts: list[PackingLayout], length: Column, row_number: Column
) -> Column:
    runs, first_sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for run_length, repeats in layout.runs:
            runs.append(
                (run_length, first_sequence_id, offset, repeats, layout.sequences)
            )
            offset += run_length * repeats
        first_sequence_id += layout.sequences
    lookup_slots = partial(_lookup_slots, np.array(sorted(runs), np.int64))

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        return lookup_slots(lengths, numbers)

    return assign_slots(length, row_number)


def pack(
    chunks: DataFrame,
    capacity: int = 1024,
    max_size_classes: int = 256,
    small_fraction: float = 1 / 4,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 and leave no gaps.

    Chunks whose ``length`` exceeds ``small_fraction`` of the capacity are rounded to at most ``max_size_classes``
    sizes. Equal-length and duplicate chunks each get their own slot, in storage order. Empty input gives empty
    output. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. Raises
    ``ValueError`` if a length is null or out of range.
    """
    prepare(chunks.sparkSession)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    numbered, counts = number_rows_within_groups(
        chunks.drop("sequence_id", "offset"), valid_length
    )
    histogram = dict(counts.collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slot = _slot_column(
        plan_layouts(histogram, capacity, max_size_classes, small_fraction),
        F.col("row.length"),
        F.col("number"),
    )
    return numbered.withColumn("slot", slot).select("row.*", "slot.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, keeping the chunks' ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
