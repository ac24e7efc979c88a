"""Document likelihood scoring with a byte-level PPM model and a unigram word baseline.

Both models lowercase ASCII letters, split the text into words and append an end-of-text token. Both are trained on
counts from all training documents, without pruning. Words are identified by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import ppm
from starloom.llm.ragged import (
    to_struct_array,
    factorize,
    offsets_to_parent_indices,
    segment_sum,
)
from starloom.llm.weights import (
    DEFERRED_KEYS_SCHEMA,
    FrequentKeyTable,
    WeightTable,
    count_deferred_keys,
)
from starloom.llm.words import TokenizedTexts
from starloom.llm.workers import map_chunks, prepare, make_text_udf
from starloom.runtime.scratch import materialize

# Additive smoothing for the baseline, applied to every token and to one shared out-of-vocabulary token.
SMOOTHING = 0.1

_END_TOKEN = 0
_PARTIAL_SCORE_SCHEMA = f"n_tokens long, n_known long, gain double, words_due {DEFERRED_KEYS_SCHEMA}, score double, trie_due {DEFERRED_KEYS_SCHEMA}"


@dataclass(frozen=True)
class LanguageModel:
    """The PPM ``trie`` and baseline ``words`` tables. Word weights are log probabilities relative to an unknown word."""

    order: int
    trie: WeightTable
    words: WeightTable
    train_tokens: int
    vocabulary: int

    @property
    def unknown_log_p(self) -> float:
        return math.log10(
            SMOOTHING / (self.train_tokens + SMOOTHING * (self.vocabulary + 1))
        )


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(pc.ascii_lower(texts))


def _to_token_keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return keys, words.bounds + np.arange(len(words.bounds))


def _count_keys(
    docs: DataFrame, extract_keys: Callable[[TokenizedTexts], np.ndarray]
) -> DataFrame:
    def count_chunk_keys(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(
            extract_keys(_split_lowercase_words(chunk["text"])), return_counts=True
        )
        return pa.record_batch({"key": keys, "count": counts})

    partial_counts_df = map_chunks(
        docs.select("text"), count_chunk_keys, "key long, count long", 2**22, 2**14
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame, order: int = 4, max_broadcast_rows: int = 2**20
) -> LanguageModel:
    """Train both models on ``text``, with PPM contexts of up to ``order`` bytes. Rows are not deduplicated.

    At most ``max_broadcast_rows`` rows of each of the two model tables are broadcast. This does not affect scores.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {ppm.MAX_ORDER}")
    prepare(docs.sparkSession)
    trie_df = ppm.build_trie(
        _count_keys(
            docs, lambda words: ppm.extract_byte_ngrams(words.joined(), order)[0]
        ),
        order,
    )
    gain = F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
    words_df = materialize(
        _count_keys(docs, lambda words: _to_token_keys(words)[0]).withColumn(
            "weight", gain
        ),
        "word-counts",
    )
    num_tokens, vocab_size = words_df.agg(F.sum("count"), F.count("*")).first()
    tables = WeightTable.divide(trie_df, max_broadcast_rows), WeightTable.divide(
        words_df, max_broadcast_rows
    )
    return LanguageModel(order, *tables, num_tokens or 0, vocab_size)


def _compute_partial_scores(
    texts: pa.Array,
    trie: FrequentKeyTable,
    frequent_words: FrequentKeyTable,
    order: int,
) -> pa.StructArray:
    words = _split_lowercase_words(texts)
    tokens, offsets = _to_token_keys(words)
    unique_tokens, inverse_indices = factorize(tokens)
    gains = frequent_words.find(unique_tokens.to_numpy())[inverse_indices]
    is_deferred = np.isnan(gains)
    score, deferred_trie_keys = ppm.score_texts(words.joined(), trie, order)
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=segment_sum(~is_deferred, offsets),
        gain=segment_sum(np.nan_to_num(gains), offsets),
        words_due=count_deferred_keys(
            offsets_to_parent_indices(offsets)[is_deferred],
            tokens[is_deferred],
            len(texts),
        ),
        score=score,
        trie_due=deferred_trie_keys,
    )


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 likelihoods ``base_score`` and ``score`` for each row.

    ``score`` comes from PPM; multiply it by -log2(10) for the code length in bits. A null or empty ``text`` is scored
    as just the end token, and long texts are not truncated. Duplicate rows and null or duplicate IDs are scored
    independently. An empty model is uniform over bytes. Empty input gives empty output. Other columns are ignored.
    """
    broadcast_trie = model.trie.head
    broadcast_words = model.words.head
    order = model.order
    score_udf = make_text_udf(
        lambda texts: _compute_partial_scores(
            texts, broadcast_trie.value, broadcast_words.value, order
        ),
        _PARTIAL_SCORE_SCHEMA,
        2**20,
    )
    scored_df = docs.select("doc_id", score_udf("text").alias("partial")).select(
        "doc_id", "partial.*"
    )
    partial_scores_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )
    rare_words_df = model.words.tail_sums(partial_scores_df, "row", "words_due").toDF(
        "row", "rare_words", "rare_gain"
    )
    rare_paths_df = model.trie.tail_sums(
        partial_scores_df, "row", "trie_due"
    ).selectExpr("row", "weight AS rare_score")
    gain = F.col("gain") + F.zeroifnull("rare_gain")
    return (
        partial_scores_df.join(rare_words_df, "row", "left")
        .join(rare_paths_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_words")).alias("n_known"),
            (gain + F.col("n_tokens") * model.unknown_log_p).alias("base_score"),
            (F.col("score") + F.zeroifnull("rare_score")).alias("score"),
        )
    )
