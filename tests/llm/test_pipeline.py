from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.runtime.scratch import materialize
from tests.llm.corpus import Doc, create_documents_df, random_text


@pytest.fixture
def folder(spark, tmp_path):
    """Factory that writes the documents and labels tables and returns their directory."""

    def write_tables(docs: list[Doc], labels: list[tuple]) -> str:
        df = create_documents_df(spark, docs).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        df.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_every_stage_takes_effect_and_handles_edge_cases(spark, odd_rows, folder):
    # The toxic term and the password are synthetic test data.
    rng = Random(2)
    toxic_docs = [
        Doc(1000 + i, " grubwix ".join(random_text(rng, 15) for _ in range(4)))
        for i in range(30)
    ]
    secret_doc = Doc(
        2000, f"{random_text(rng, 60)} password=hunter2222 {random_text(rng, 5)}"
    )
    labels = [(doc.doc_id, 0) for doc in odd_rows] + [
        (doc.doc_id, 1) for doc in toxic_docs[:24]
    ]
    data_dir = folder([*odd_rows, *toxic_docs, secret_doc], labels)

    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    non_toxic, deduplicated, redacted, mixed, packed = results

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        doc.doc_id for doc in [*odd_rows, secret_doc]
    )
    id_counts = Counter(row.doc_id for row in deduplicated)
    assert (
        id_counts.keys() >= set(range(60))
        and id_counts[7] == 1
        and not id_counts.keys() & {*range(100, 130), 203}
    )
    (redacted_row,) = set(redacted) - set(deduplicated)
    assert redacted_row.text == secret_doc.text.replace(
        "password=hunter2222", "[REDACTED]"
    )
    assert redacted_row.n_chars == len(redacted_row.text) and len(redacted) == len(
        deduplicated
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, folder):
    packed = corpus_pipeline.run(spark, folder([], []))
    assert packed.collect() == []
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
