from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.languages import (
    bundle_trigrams,
    identify_languages,
    train_language_profiles,
    extract_trigrams,
)
from starloom.llm.queries import language_predictions, read_table
from tests.llm.corpus import Doc, create_documents_df, random_text
from tests.support.compare import row_multiset


def _profile(text: str) -> np.ndarray:
    trigrams, counts = np.unique(
        extract_trigrams(pa.array([text]))[0], return_counts=True
    )
    (vector,) = bundle_trigrams(counts[None], trigrams, 4096)
    return vector / np.linalg.norm(vector)


def test_binding_encodes_letter_order_and_bundling_preserves_similarity():
    assert _profile("Abcd, efgh!") @ _profile("efgh abcd") == pytest.approx(1)
    assert _profile("abcd efgh") @ _profile("abcd wxyz") == pytest.approx(0.5, abs=0.06)
    assert _profile("abcd") @ _profile("dcba") == pytest.approx(0, abs=0.06)


def test_held_out_accuracy(spark, sample):
    predicted = language_predictions(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predicted.where("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_handles_edge_cases_and_classifies_on_full_text(spark, odd_docs, odd_rows):
    rng = Random(0)
    bilingual_doc = Doc(
        400, f"{random_text(rng, 3000, 'xa')} {random_text(rng, 60_000, 'xb')}", "xb"
    )
    model = train_language_profiles(odd_docs.where("doc_id % 2 <=> 0 OR lang IS NULL"))
    rows = identify_languages(
        create_documents_df(spark, [*odd_rows, bilingual_doc]).drop("lang"), model
    ).collect()

    assert Counter(row.doc_id for row in rows) == Counter(
        doc.doc_id for doc in [*odd_rows, bilingual_doc]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    predictions = {(row.doc_id, row.lang_pred) for row in rows}
    assert {
        (doc.doc_id, doc.lang) for doc in [*odd_rows[:60], bilingual_doc]
    } <= predictions
    assert {doc_id for doc_id, language in predictions if language == "und"} == {
        None,
        300,
        301,
        302,
        306,
    }


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(
    odd_docs, no_docs
):
    model = train_language_profiles(no_docs)
    assert row_multiset(
        identify_languages(odd_docs, model), "lang_pred", "score"
    ).keys() == {("und", 0.0)}
    assert identify_languages(no_docs, model).collect() == []
