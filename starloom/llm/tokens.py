"""Cached byte-level BPE tokenization, at a fraction of the cost of encoding each text in full.

A byte-level BPE tokenizer never merges across the last whitespace before a word. Texts are split there, and each
worker encodes a distinct segment once and caches the result. The token IDs exactly match those of the full text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    factorize,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Frequent words tend to appear early, so a full cache does not evict. It is reset periodically in case the data drifts.
MAX_CACHE_BYTES = 2**23
_CACHE_RESET_AFTER_PARTS = 10**7
_EMPTY_CACHE = pa.table(dict.fromkeys(["part", "ids"], pa.array([], pa.binary())))
_PARTS_PER_CALL = 64

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
_IS_NON_SPACE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class CachingTokenizer:
    """A tokenizer, loaded from a JSON string, that caches the token IDs of the segments it encodes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "a byte-level tokenizer without a normalizer or a prefix space is needed"
            )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # An added token terminates the preceding text, so the whitespace before it must not be split.
        added_first_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = _IS_NON_SPACE & ~np.isin(np.arange(256), added_first_bytes)
        self._known = _EMPTY_CACHE
        self._learned = 0

    def _learn(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            [texts[start : start + _PARTS_PER_CALL]]
            for start in range(0, len(texts), _PARTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        encoded_segments = to_binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                get_bytes_and_offsets(segments)[1],
            ),
        )

        self._learned += len(segments)
        if self._learned > _CACHE_RESET_AFTER_PARTS:
            self._known, self._learned = _EMPTY_CACHE, 0
        if self._known.nbytes < MAX_CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"part": segments, "ids": encoded_segments})]
            )
        return encoded_segments

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        matches = pc.index_in(self._known["part"], distinct_segments)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_segments)), hits)
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(matches.is_valid()).chunks,
                self._learn(distinct_segments.take(misses)),
            ]
        )
        return ids.take(np.argsort(np.append(hits, misses)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(_IS_SPACE[data[:-1]])
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        distinct_segments, codes = factorize(to_binary_array(data, boundaries))
        ids, segment_offsets = get_bytes_and_offsets(
            self._ids_of(distinct_segments).take(codes)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            segment_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> CachingTokenizer:
    """Return this worker's tokenizer, reused across tasks. Parallelism is disabled because each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachingTokenizer(tokenizer_json)
