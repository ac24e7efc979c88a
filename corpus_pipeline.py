"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, redact secrets, resample sources by weight, and pack the
result. Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns. See the operators' docstrings for how null, empty, long and duplicate
rows are handled; empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import mixing, packing, queries, secrets, simhash, toxicity
from starloom.runtime.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs,
        queries.train_toxicity_model(spark, docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars`` if the column exists."""
    redacted = secrets.redact_secrets(docs, secrets.train_secret_tagger(docs))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero to three times and keeps its id."""
    return mixing.mix(
        docs,
        mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        max_epochs=queries.MAX_EPOCHS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return chunks with token ids and positions for ``packing.assemble_sequences``. Duplicates are all packed."""
    return packing.pack(
        queries.token_chunks_with_checksums(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
