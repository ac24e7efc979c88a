"""Detect and redact credentials with three regex patterns and a conditional random field (CRF) for what they miss.

The CRF assigns each token a BIO tag (beginning of, inside or outside a secret). The corpus is unlabelled, so the
model is trained on a sample that is weakly labelled by the patterns and augmented with synthetic credentials in
other formats and with hard negatives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import crf
from starloom.llm.secret_examples import generate_example_line
from starloom.llm.secret_features import NUM_FEATURES, Tokens
from starloom.llm.training import SampleLimits, fetch_texts, text_digest_and_size
from starloom.llm.workers import prepare, make_text_udf


class SecretPattern(NamedTuple):
    """A regex prefix (``lead``) followed by at least ``shortest`` characters from the ``characters`` class."""

    lead: str
    characters: str
    shortest: int

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield ``(row, match)`` for each leftmost non-overlapping match, skipping those that are too short."""
        is_candidate = pc.match_substring_regex(
            texts, f"{self.lead}{self.characters}{{{self.shortest}}}"
        )
        pattern = re.compile(f"{self.lead}(?P<run>{self.characters}+)", re.ASCII)
        for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)).tolist():
            row_matches = pattern.finditer(texts[row].as_py())
            yield from (
                (row, match)
                for match in row_matches
                if len(match["run"]) >= self.shortest
            )


class SecretSpan(NamedTuple):
    """The span of a detected secret, in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        6,
    ),
    "access": SecretPattern("AKIA", "[A-Z0-9]", 16),
    "hex": SecretPattern("", "[0-9a-f]", 24),
}
CRF_SPAN_KIND = "crf"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_CHAIN_TOKENS, _PLAIN_CHAINS = 16, 1000


def _inject_examples(
    text: str, num_examples: int, rng: Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert synthetic examples between words and return the new text and their secret spans (empty for negatives)."""
    words = text.split(" ")
    augmented, spans, cursor = "", [], 0
    for position in sorted(rng.choices(range(len(words) + 1), k=num_examples)):
        prefix, secret, suffix = generate_example_line(rng)
        augmented += " ".join([*words[cursor:position], prefix])
        spans.append((len(augmented), len(augmented) + len(secret)))
        augmented = f"{augmented}{secret}{suffix} "
        cursor = position
    return augmented + " ".join(words[cursor:]), spans


def fit_tagger(texts: list[str], num_examples: int, seed: int) -> crf.CRFModel:
    """Train the tagger on in-memory texts, with about ``num_examples`` synthetic examples spread unevenly over them."""
    rng, texts = Random(seed), texts or [""]
    weights = np.array([rng.random() ** 3 * (len(text) + 1) for text in texts])
    example_counts = np.rint(num_examples * weights / weights.sum()).astype(int)
    augmented, spans = zip(
        *(
            _inject_examples(text, count, rng)
            for text, count in zip(texts, example_counts)
        )
    )
    for kind, pattern in PATTERNS.items():
        for row, match in pattern.matches(pa.array(augmented)):
            spans[row].append(match.span("run" if kind == "assign" else 0))

    tokens = Tokens(pa.array(augmented))
    is_secret = np.zeros(len(tokens.starts), bool)
    centres = rng.choices(range(len(tokens.starts)), k=_PLAIN_CHAINS)
    for text, offset, text_spans in zip(augmented, tokens.text_bounds, spans):
        for span in text_spans:
            start, end = (offset + len(text[:position].encode()) for position in span)
            centres.append(np.searchsorted(tokens.ends, start, side="right"))
            is_secret[centres[-1] : np.searchsorted(tokens.starts, end)] = True

    sequences = (
        np.arange(_CHAIN_TOKENS)[:, None] - _CHAIN_TOKENS // 2 + np.unique(centres)
    ) % len(is_secret)
    follows_secret = np.pad(is_secret[sequences[:-1]], ((1, 0), (0, 0)))
    tags = np.where(
        is_secret[sequences],
        np.where(follows_secret, crf.INSIDE, crf.BEGIN),
        crf.OUTSIDE,
    )
    return crf.fit(
        np.dstack(
            [features[indices[sequences]] for features, indices in tokens.features()]
        ),
        tags,
        NUM_FEATURES,
    )


def train_secret_tagger(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(600, 2**21),
    num_examples: int = 2000,
    seed: int = 0,
) -> crf.CRFModel:
    """Train the tagger on a sample of whole documents plus synthetic examples, which are sufficient on their own."""
    sampled_digests = sample_limits.draw(docs.select(*text_digest_and_size()))
    texts = fetch_texts(docs, sampled_digests)
    return fit_tagger([texts[digest] for digest in sampled_digests], num_examples, seed)


def _predict_spans(
    texts: pa.Array, model: crf.CRFModel
) -> Iterator[tuple[int, SecretSpan]]:
    tokens = Tokens(texts)
    emissions = sum(
        model.weights[features].sum(axis=1).take(indices, axis=0)
        for features, indices in tokens.features()
    )
    tags = crf.decode(emissions, tokens.bounds, model.transitions)
    first_tokens = np.flatnonzero(tags == crf.BEGIN)
    last_tokens = np.flatnonzero(
        (tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE)
    )
    rows = np.searchsorted(tokens.bounds, first_tokens, side="right") - 1

    continuation_bytes = np.flatnonzero(tokens.data >> 6 == 0b10)
    byte_offsets = np.stack(
        [
            tokens.text_bounds[rows],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    for row, start, end in zip(
        rows.tolist(), (starts - text_starts).tolist(), (ends - text_starts).tolist()
    ):
        yield row, SecretSpan(CRF_SPAN_KIND, start, end)


def find_spans(texts: pa.Array, model: crf.CRFModel) -> list[list[SecretSpan]]:
    """Return each text's secret spans sorted by start. Ties follow pattern order, with CRF spans last."""
    spans_by_row = defaultdict(list)
    for kind, pattern in PATTERNS.items():
        for row, match in pattern.matches(texts):
            spans_by_row[row].append(SecretSpan(kind, *match.span()))
    for row, span in _predict_spans(texts, model):
        spans_by_row[row].append(span)
    return [
        sorted(spans_by_row[row], key=lambda span: span.start)
        for row in range(len(texts))
    ]


def _redact_text(text: str, spans: list[SecretSpan], replacement: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], replacement
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _map_spans(
    docs: DataFrame,
    model: crf.CRFModel,
    return_type: str,
    build_result: Callable[..., pa.Array],
) -> Column:
    broadcast_model = prepare(docs.sparkSession).sparkContext.broadcast(model)
    return make_text_udf(
        lambda texts: build_result(texts, find_spans(texts, broadcast_model.value)),
        return_type,
        2**20,
    )("text")


def scan_secrets(docs: DataFrame, model: crf.CRFModel) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``).

    ``kind`` is a pattern name, or ``crf`` for tagger predictions. Spans of different kinds may overlap; those with
    the same start follow pattern order, with ``crf`` last. Null or empty text has no spans. Duplicate rows and rows
    with null or duplicate IDs are all returned. Empty input gives empty output, and other columns are ignored.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    spans = _map_spans(
        docs,
        model,
        return_type,
        lambda _, spans_by_row: pa.array(spans_by_row, _SPANS_TYPE),
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, model: crf.CRFModel, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Redact ``text`` with one ``replacement`` per group of overlapping spans. Keeps all rows, columns and nulls."""

    def redact(texts: pa.Array, spans_by_row: list[list[SecretSpan]]) -> pa.Array:
        redacted = [
            _redact_text(text.as_py(), spans, replacement) if spans else None
            for text, spans in zip(texts, spans_by_row)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(_map_spans(docs, model, "string", redact), "text")
    )
