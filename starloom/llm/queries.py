"""Run the corpus operators with production settings on full tables from a directory of Parquet files.

The directory contains ``documents``, ``labels`` and ``embeddings``. Results contain counts and digests instead of
text, so runs can be compared cheaply. Each model holds out one fold of the documents for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import languages, likelihood, mixing, packing, secrets, toxicity
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.quality import assess_quality
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.substrings import remove_repeated_passages
from starloom.runtime.session import apply_defaults

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), width=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match counts per pattern, a digest of those matches, and all regex and CRF spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, sf_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.kind != secrets.CRF_SPAN_KIND)
    return secrets.scan_secrets(docs, secrets.train_secret_tagger(docs)).select(
        "doc_id",
        *map(count_spans, secrets.PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``sf_dir``, excluding the held-out quarter."""
    return toxicity.train_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~_is_held_out(4, 2))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    docs = read_table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, sf_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(4, 2), "score", predicted)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours in the full table for each vector whose ID is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def token_chunks_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks and add a checksum of each chunk's token IDs."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.build_token_chunks(
        docs, tokenizer_path, END_ID, SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's position."""
    return packing.pack(
        token_chunks_with_checksums(read_table(spark, sf_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 likelihood under PPM and unigram models trained on 90% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(10, 0)
    model = likelihood.train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = likelihood.score_likelihood(docs, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the base rules and the peer comparison."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = assess_quality(read_table(spark, sf_dir, "documents"))
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(3, 1)
    predicted = languages.identify_languages(
        docs, languages.train_language_profiles(docs.where(~held_out))
    )
    return predicted.select("doc_id", held_out, "lang_pred", "score")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
