"""Word and subword features for a text classifier: each word is represented by its hash and its byte n-grams.

The n-grams let a model recognise inflected, misspelt and unseen words. Only discriminative features and the most
frequent words get an embedding; including all the rare ones would only let the model overfit.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.ragged import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    factorize,
    offsets_to_parent_indices,
    concat_ranges,
)
from starloom.llm.words import TokenizedTexts, hash_strings

# Lengths of the byte n-grams taken from anywhere in a word, and of the prefixes and suffixes.
RUN_LENGTHS, AFFIX_LENGTHS = (3, 4, 5), (6, 7)
NUM_COMMON_WORDS = 32
MAX_INFORMATIVE_FEATURES = 2**15

# Padding for positions past the end of a text. It always has an embedding.
PAD_TOKEN = ""

# A feature is discriminative if its G statistic exceeds this threshold (p is about 1e-6).
_MIN_G_STATISTIC = 24.0


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and strip leading and trailing punctuation."""
    words = TokenizedTexts.split(pc.utf8_lower(texts))
    return TokenizedTexts(pc.ascii_trim(words.flat, string.punctuation), words.bounds)


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return feature keys and their word indices. N-grams are keyed by their bytes, and words by a negative hash."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    byte_windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    parent_indices = offsets_to_parent_indices(offsets)
    remaining_bytes = offsets[1:][parent_indices] - np.arange(len(data))
    keys = [(hash_strings(words) | np.uint64(1 << 63)).view(np.int64)]
    word_indices = [np.arange(len(words))]
    starts = {
        length: np.flatnonzero(remaining_bytes >= length) for length in RUN_LENGTHS
    }
    for length in AFFIX_LENGTHS:
        is_longer = np.diff(offsets) > length
        starts[length] = np.concatenate(
            [offsets[:-1][is_longer], offsets[1:][is_longer] - length]
        )
    for length, positions in starts.items():
        keys.append(byte_windows[positions] & (1 << 8 * length) - 1)
        word_indices.append(parent_indices[positions])
    return np.concatenate(keys), np.concatenate(word_indices)


@dataclass(frozen=True)
class SubwordFeatures:
    """A ragged array of features per word: ``features`` holds vocabulary indices and ``bounds`` holds the offsets."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: np.ndarray) -> SubwordFeatures:
        keys, word_indices = _extract_features(words)
        feature_ids = pc.index_in(keys, pa.array(vocabulary)).fill_null(-1).to_numpy()
        feature_ids, word_indices = (
            feature_ids[feature_ids >= 0],
            word_indices[feature_ids >= 0],
        )
        return cls(
            feature_ids[np.argsort(word_indices, kind="stable")],
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
        )

    def take(self, word_indices: np.ndarray) -> SubwordFeatures:
        starts = self.bounds[word_indices]
        lengths = self.bounds[word_indices + 1] - starts
        return SubwordFeatures(
            self.features[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


def select_vocabulary(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features to embed and each one's association with label 1, from 0 (none) to 1 (exclusive)."""
    distinct, codes = factorize(words.flat)
    text_indices, word_codes = np.divmod(
        np.unique(offsets_to_parent_indices(words.bounds) * len(distinct) + codes),
        max(1, len(distinct)),
    )
    keys, word_indices = _extract_features(distinct)
    features, feature_ids = factorize(keys)
    features = features.to_numpy()

    def count_occurrences(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            feature_ids, np.bincount(word_codes, weights, len(distinct))[word_indices]
        )

    total = count_occurrences(None)
    positive = count_occurrences(labels[text_indices])
    base_rate = (positive.sum() + 0.5) / (total.sum() + 1)
    rate = np.clip(positive / total, 1e-9, 1 - 1e-9)
    g_statistic = (
        2
        * total
        * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
    )
    association = (rate - base_rate) / (1 - base_rate)
    g_statistic[association < 0.5] = 0

    informative = np.argsort(-g_statistic, kind="stable")[
        : min(MAX_INFORMATIVE_FEATURES, (g_statistic > _MIN_G_STATISTIC).sum())
    ]
    common = np.flatnonzero(features < 0)[
        np.argsort(-total[features < 0], kind="stable")[:NUM_COMMON_WORDS]
    ]
    selected = np.union1d(informative, common)
    pad_features = _extract_features(pa.array([PAD_TOKEN]))[0]
    return np.append(features[selected], pad_features), np.append(
        association[selected] * np.isin(selected, informative), 0.0
    )
