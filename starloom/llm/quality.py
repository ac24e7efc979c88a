"""Document quality filters: fixed thresholds on length and repetition, plus per-group outlier detection.

Text statistics vary by language and source, so each combination gets its own robust estimate. Everything here is a
Spark SQL expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.outliers import Feature, chi_square_quantile, with_robust_distance
from starloom.llm.words import WORD_PATTERN, tokenize
from starloom.runtime.scratch import materialize
from starloom.runtime.session import apply_defaults

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
_PEER_GROUP_COLUMNS = ["lang", "source"]


def _sorted_ngrams(words: Column) -> Column:
    """Return the hash and position of each word n-gram, sorted so that duplicates are adjacent."""

    def build_ngram(first_word: Column, position: Column) -> Column:
        next_words = (
            words[position + offset] for offset in range(1, REPEAT_NGRAM_SIZE)
        )
        return F.struct(
            F.xxhash64(first_word, *next_words).alias("hash"), position.alias("place")
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    return F.sort_array(F.transform(first_words, build_ngram))


def _find_repeat_positions(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram.hash == F.get(ngrams, i - 1).hash) | (
            ngram.hash == F.get(ngrams, i + 1).hash
        )

    return F.sort_array(F.filter(ngrams, is_duplicate).place)


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by n-grams starting at the sorted ``positions``, counting overlaps once."""
    word_counts = F.transform(
        positions,
        lambda position, i: F.least(
            F.get(positions, i + 1) - position, F.lit(REPEAT_NGRAM_SIZE)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over the full ``text`` for each input row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in repeated n-grams).
    """
    text = F.col("text")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Give each array its own column so that higher-order functions do not recompute it per element.
    return (
        docs.select(
            "doc_id", *_PEER_GROUP_COLUMNS, F.coalesce(text, F.lit("")).alias("text")
        )
        .withColumns({"words": tokenize(text), "lines": lines})
        .withColumns({**counts, "windows": _sorted_ngrams(F.col("words"))})
        .withColumn("places", _find_repeat_positions(F.col("windows")))
        .withColumn("n_repeat_words", _count_covered_words(F.col("places")))
        .select(
            "doc_id",
            *_PEER_GROUP_COLUMNS,
            *(F.col(name).cast("long") for name in [*counts, "n_repeat_words"]),
        )
    )


def _build_features() -> list[Feature]:
    """Build word count and ratio features, with log or square root transforms to stabilize their variance."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return [
        Feature(F.log1p("n_words"), floor=0.75),
        Feature(F.log1p(ratio("word_chars", "n_words")), floor=0.05),
        Feature(F.sqrt(ratio("n_symbols", "word_chars")), floor=0.03),
        Feature(F.sqrt(ratio("n_capitals", "word_chars")), floor=0.04),
        Feature(F.sqrt(ratio("n_dup_lines", "n_words")), floor=0.05),
        Feature(F.sqrt(ratio("n_repeat_words", "n_words")), floor=0.12),
    ]


def assess_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-9,
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns plus ``base_failed``, robust ``distance`` and a ``kept`` flag.

    A document fails the base rules if it is too short or too repetitive. The rest are compared within their ``lang``
    and ``source`` group, and rejected above the distance that Gaussian data would exceed with probability
    ``false_positive_rate``. The default is small because the statistics of good documents have heavier tails.

    A null or empty text has no words and fails. A null language or source is a valid group key. A document that is
    alone in its group, or identical to the rest, is never an outlier. The distance is null if the whole group fails
    the base rules. Duplicate rows are counted individually, and ids are passed through. Empty input gives empty
    output, and other columns are ignored.
    """
    apply_defaults(docs.sparkSession)
    too_short = F.col("n_words") < min_words
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats = materialize(compute_text_statistics(docs), "text-statistics").withColumn(
        "base_failed", too_short | too_repetitive
    )
    features = _build_features()
    passes_base_rules = ~F.col("base_failed")
    max_distance = math.sqrt(
        chi_square_quantile(1 - false_positive_rate, len(features))
    )
    scored_docs = with_robust_distance(
        stats, _PEER_GROUP_COLUMNS, features, fit_on=passes_base_rules
    )
    return scored_docs.withColumn(
        "kept", passes_base_rules & (F.col("distance") <= max_distance)
    )
