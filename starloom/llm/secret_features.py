"""Tokenization and feature extraction for the secret tagger: token shape, context and document-level features."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    factorize,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sum,
)

# Patterns that assign a token's role, used as a context feature by its neighbours. The first match takes precedence.
CUE_PATTERNS = (
    r"^(AKIA|ASIA|AIza|eyJ|gh[pousr]_|glpat-|sk[-_]|xox[abp]-)",
    r"(?i)pass(word|wd|phrase)|pwd|secret|token|key$|credential",
    r"(?i)^(bearer|basic|authorization)$",
    r"""^["']?[:=]>?["']?$""",
    r"""^=*["']""",
    r"^\.$",
    r"^[!-*,.:-@\[-^`{-~]",
)
_KEYWORD, _ASSIGNMENT = 1, 3

# Relative positions of the neighbouring tokens whose roles are used as features.
NEIGHBOUR_OFFSETS = (-3, -2, -1, 1, 2)

_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 20, 24, 32, 48)
_SWITCH_BINS = (1, 2, 4, 7, 12)
_ASSIGNMENT_RATIO_BINS = (1e-9, 0.01, 0.05)
_FILE_TOKEN_BINS = (30, 300, 3000)

# A token matching no cue gets one of four roles, based on length and digit presence. The last role is a text boundary.
_NUM_ROLES = len(CUE_PATTERNS) + 5
_LENGTHS = len(_LENGTH_BINS) + 1
_SWITCHES = len(_SWITCH_BINS) + 1
_FEATURE_GROUP_SIZES = (
    64,
    64 * _LENGTHS,
    _SWITCHES * _LENGTHS,
    _NUM_ROLES,
    *[_NUM_ROLES] * len(NEIGHBOUR_OFFSETS),
    _NUM_ROLES**2,
    2,
    4,
    4,
)
NUM_FEATURES = sum(_FEATURE_GROUP_SIZES)


def _build_byte_lookup(*classes: bytes) -> np.ndarray:
    """Build a lookup table from each byte to its 1-based class ID, or 0 if it is in no class."""
    table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(classes, 1):
        table[list(members)] = class_id
    return table


_BEYOND_ASCII = bytes(range(128, 256))
_JOINERS = b"_+/-"
_ALPHABETS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)
_ALPHABET_BY_BYTE = _build_byte_lookup(*_ALPHABETS, _JOINERS, _BEYOND_ASCII)
_IS_HEX = _build_byte_lookup(string.hexdigits.encode())
_WHITESPACE_KIND = 1
_KIND_BY_BYTE = _build_byte_lookup(
    string.whitespace.encode(), b"".join([*_ALPHABETS, _JOINERS, _BEYOND_ASCII])
)


def _assign_roles(tokens: pa.Array, fallback_roles: np.ndarray) -> np.ndarray:
    any_cue = "|".join(f"(?:{cue})" for cue in CUE_PATTERNS)
    cue_indices = np.flatnonzero(
        pc.match_substring_regex(tokens, any_cue).to_numpy(zero_copy_only=False)
    )
    matches = [
        pc.match_substring_regex(tokens.take(cue_indices), cue).to_numpy(
            zero_copy_only=False
        )
        for cue in CUE_PATTERNS
    ]
    roles = len(CUE_PATTERNS) + fallback_roles
    roles[cue_indices] = np.argmax(matches, axis=0)
    return roles


def _extract_shape_features(tokens: pa.Array) -> list[np.ndarray]:
    """Return four features per token: character classes, classes x length, class switches x length, and role."""
    data, offsets = get_bytes_and_offsets(tokens)
    char_classes = _ALPHABET_BY_BYTE[data]
    lengths = np.diff(offsets)
    class_mask = np.bitwise_or.reduceat(1 << char_classes, offsets[:-1]) >> 1
    char_flags = 2 * class_mask.astype(np.int64) + np.minimum.reduceat(
        _IS_HEX[data], offsets[:-1]
    )
    is_switch = char_classes != np.roll(char_classes, 1)
    is_switch[offsets[:-1]] = False
    length_bin = np.digitize(lengths, _LENGTH_BINS)
    switch_bin = np.digitize(segment_sum(is_switch, offsets), _SWITCH_BINS)
    has_digit = class_mask >> 2 & 1
    roles = _assign_roles(tokens, 2 * (lengths >= 16) + has_digit)
    return [
        char_flags,
        char_flags * _LENGTHS + length_bin,
        switch_bin * _LENGTHS + length_bin,
        roles,
    ]


class Tokens:
    """A batch of texts tokenized into runs of word characters and runs of punctuation.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated texts. ``bounds`` holds each text's
    token offsets, and ``text_bounds`` holds its byte offsets.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = get_bytes_and_offsets(texts)
        byte_kinds = _KIND_BY_BYTE[self.data]
        is_boundary = np.append(byte_kinds != np.roll(byte_kinds, 1), True)
        is_boundary[self.text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_token = byte_kinds[boundaries[:-1]] != _WHITESPACE_KIND
        self.starts = boundaries[:-1][is_token]
        self.ends = boundaries[1:][is_token]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self._distinct, self._places = factorize(
            to_binary_array(self.data, boundaries).filter(is_token)
        )

    def _neighbour(self, roles: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(roles, -offset)
        pad_lengths = np.minimum(np.diff(self.bounds), abs(offset))
        shifted[
            concat_ranges(
                self.bounds[:-1] if offset < 0 else self.bounds[1:] - pad_lengths,
                pad_lengths,
            )
        ] = (
            _NUM_ROLES - 1
        )
        return shifted

    def _views(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        shape_features = _extract_shape_features(self._distinct)
        yield shape_features, self._places

        roles = shape_features[-1].astype(np.int8)[self._places]
        dims = (_NUM_ROLES,) * len(NEIGHBOUR_OFFSETS)
        contexts, indices = factorize(
            np.ravel_multi_index(
                [self._neighbour(roles, offset) for offset in NEIGHBOUR_OFFSETS], dims
            )
        )
        roles_by_offset = dict(
            zip(NEIGHBOUR_OFFSETS, np.unravel_index(contexts.to_numpy(), dims))
        )
        yield [
            *roles_by_offset.values(),
            roles_by_offset[-2] * _NUM_ROLES + roles_by_offset[-1],
        ], indices

        token_counts = np.diff(self.bounds)
        assignment_ratio = segment_sum(roles == _ASSIGNMENT, self.bounds) / np.maximum(
            token_counts, 1
        )
        has_keyword = np.minimum(segment_sum(roles == _KEYWORD, self.bounds), 1)
        doc_features = [
            has_keyword,
            np.digitize(assignment_ratio, _ASSIGNMENT_RATIO_BINS),
            np.digitize(token_counts, _FILE_TOKEN_BINS),
        ]
        yield doc_features, offsets_to_parent_indices(self.bounds)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a feature ID table and each token's row index into it, for shape, context and document features."""
        group_offsets = iter(lengths_to_offsets(_FEATURE_GROUP_SIZES))
        for columns, indices in self._views():
            yield np.column_stack(
                [values + next(group_offsets) for values in columns]
            ), indices
