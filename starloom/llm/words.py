"""Word tokenization and hashing. All operators that count words split on ASCII whitespace, as defined here."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    factorize,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Same seed as Spark's xxhash64, so hashes computed in Python workers match those computed in SQL.
HASH_SEED = 42


def tokenize(text: Column | str) -> Column:
    """Split a text into an array of words. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(encoded)
    )


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of the ``width`` elements at each start. ``base`` must be odd.

    Each hash is a difference of prefix sums, rescaled to start at ``base**1``, so the cost is independent of width.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as a ``flat`` word array with per-text offsets in ``bounds``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = cls(
            token_lists.flatten(),
            lengths_to_offsets(token_lists.value_lengths().to_numpy()),
        )
        return tokens.where(pc.binary_length(tokens.flat).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.flat.filter(mask), lengths_to_offsets(mask)[self.bounds]
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(to_list_array(self.flat, self.bounds), " ")

    def hashes(self) -> np.ndarray:
        unique_words, token_ids = factorize(self.flat)
        return hash_strings(unique_words)[token_ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word n-gram within a text, and each text's n-gram offsets."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), lengths_to_offsets(
            ngram_counts
        )
