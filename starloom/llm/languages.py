"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a random bipolar
vector. A trigram is encoded by rotating its letter vectors by position and binding (multiplying) them. A profile
bundles (sums) a text's trigram vectors, and each document is assigned the language with the highest cosine similarity.
Trigrams are weighted by the square root of their frequency so that one repeated word cannot dominate.

Letter vectors are seeded by code point, so the model stores only one profile per language and needs no alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    factorize,
    offsets_to_parent_indices,
)
from starloom.llm.workers import map_chunks, prepare, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_CODE_POINT_BITS = 21
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted ``languages``, each with a corresponding L2-normalized row in ``profiles``."""

    languages: tuple[str, ...]
    profiles: np.ndarray


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to zero (word boundary)."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase trigram centered on each letter, packed into an integer, and the offsets of each text."""
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
    )
    letters = _build_letter_table()[code_points].astype(np.int64)
    centers = np.flatnonzero(letters[1:-1])
    trigrams = (
        letters[:-2] << 2 * _CODE_POINT_BITS
        | letters[1:-1] << _CODE_POINT_BITS
        | letters[2:]
    )
    return trigrams[centers], np.searchsorted(
        centers, lengths_to_offsets([len(text) + 1 for text in lowercased])
    )


@cache
def _letter_bits(code_point: int, dimension: int) -> np.ndarray:
    return np.random.default_rng(code_point).integers(
        256, size=dimension // 8, dtype=np.uint8
    )


def _encode_trigram_bits(trigrams: np.ndarray, dimension: int) -> np.ndarray:
    """Encode trigrams as bit-packed bipolar vectors, where multiplication is XOR. Each rotation is by eight bits."""
    encoded = np.zeros((len(trigrams), dimension // 8), np.uint8)
    for position in range(3):
        letters, letter_indices = factorize(
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        )
        vectors = np.array(
            [_letter_bits(letter, dimension) for letter in letters.to_numpy().tolist()]
        )
        encoded ^= np.roll(vectors, position, axis=1)[letter_indices]
    return encoded


def bundle_trigrams(
    counts: np.ndarray, trigrams: np.ndarray, dimension: int
) -> np.ndarray:
    """Compute one profile per row of ``counts``, whose columns correspond to the packed ``trigrams``."""
    weights = np.sqrt(counts, dtype=np.float32)
    negative_sums = np.zeros((len(weights), dimension))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch_slice = slice(start, start + _TRIGRAM_BATCH_SIZE)
        nonzero_rows = np.flatnonzero(weights[:, batch_slice].any(axis=1))
        sign_bits = np.unpackbits(
            _encode_trigram_bits(trigrams[batch_slice], dimension), axis=1
        ).astype(np.float32)
        negative_sums[nonzero_rows] += weights[nonzero_rows, batch_slice] @ sign_bits
    return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_sums


def _build_count_matrix(
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    num_rows: int,
    weights: np.ndarray | None = None,
) -> tuple:
    """Return a count matrix with ``num_rows`` rows and one column per distinct trigram, along with those trigrams."""
    unique_trigrams, col_indices = factorize(trigrams)
    counts = np.bincount(
        row_indices * len(unique_trigrams) + col_indices,
        weights,
        minlength=num_rows * len(unique_trigrams),
    )
    return counts.reshape(num_rows, len(unique_trigrams)), unique_trigrams.to_numpy()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _count_trigrams(docs: pa.RecordBatch) -> pa.RecordBatch:
    batches = []
    for language in docs["lang"].unique():
        counts = pc.value_counts(
            extract_trigrams(docs["text"].filter(pc.equal(docs["lang"], language)))[0]
        )
        batches.append(
            pa.record_batch(
                [pa.repeat(language, len(counts)), *counts.flatten()],
                ["lang", "trigram", "n"],
            )
        )
    return pa.concat_batches(batches)


def _compute_partial_profiles(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, row_indices = factorize(batch["lang"])
        counts, trigrams = _build_count_matrix(
            row_indices,
            batch["trigram"].to_numpy(),
            len(languages),
            batch["n"].to_numpy(),
        )
        profiles = to_list_array(
            bundle_trigrams(counts, trigrams, dimension).ravel(),
            dimension * np.arange(len(languages) + 1),
        )
        yield pa.record_batch({"lang": languages, "profile": profiles})


def train_language_profiles(docs: DataFrame, dimension: int = 2048) -> LanguageProfiles:
    """Train one profile per ``lang`` from all of its ``text``. Rows with a null language or no letters are ignored.

    ``dimension`` must be a multiple of 8. To bound model size, more than ``MAX_LANGUAGES`` labels raises ``ValueError``.
    """
    prepare(docs.sparkSession)
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang")
    )
    profiles_df = (
        map_chunks(labelled_df, _count_trigrams, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_compute_partial_profiles, dimension=dimension),
            "lang string, profile array<double>",
        )
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value")))
            .getField("value")
            .alias("profile")
        )
    )
    profiles = dict(sorted(profiles_df.take(MAX_LANGUAGES + 1)))
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        tuple(profiles),
        _l2_normalize(np.array(list(profiles.values())).reshape(-1, dimension)),
    )


def _predict_language(texts: pa.Array, model: LanguageProfiles) -> pa.StructArray:
    trigrams, offsets = extract_trigrams(texts)
    profiles = bundle_trigrams(
        *_build_count_matrix(offsets_to_parent_indices(offsets), trigrams, len(texts)),
        model.profiles.shape[1],
    )
    # The last column is the UNDETERMINED fallback, selected when a text has no letters or the model has no languages.
    similarities = np.column_stack(
        [
            _l2_normalize(profiles) @ model.profiles.T,
            np.where(np.diff(offsets), -np.inf, np.inf),
        ]
    )
    best_indices = similarities.argmax(axis=1)
    scores = np.where(
        best_indices < len(model.languages), similarities.max(axis=1).clip(0, 1), 0.0
    )
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(best_indices),
        score=scores,
    )


def identify_languages(docs: DataFrame, model: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its full ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the cosine similarity, clipped at 0. Ties go to the first language in the model. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model is empty. Duplicate rows and null or
    duplicate IDs are preserved. Empty input gives empty output. Other columns, including ``lang``, are ignored.
    """
    broadcast_model = prepare(docs.sparkSession).sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts: _predict_language(texts, broadcast_model.value),
        "lang_pred string, score double",
        2**19,
        128,
    )
    return docs.select("doc_id", predict_udf("text").alias("nearest")).select(
        "doc_id", "nearest.*"
    )
