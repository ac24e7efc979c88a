from collections import Counter
from random import Random

import numpy as np
import pytest

from starloom.llm import gru
from starloom.llm.queries import read_table, toxicity_scores
from starloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from starloom.llm.training import SampleLimits, fetch_texts, text_digest_and_size
from tests.llm.corpus import SYLLABLES, Doc, create_documents_df, random_text
from tests.support.compare import row_multiset

LABELS = "doc_id long, toxic int"


def _toxic_text(rng: Random, suffixes: list[str] = SYLLABLES["xa"]) -> str:
    """Generate a passage containing synthetic insults that share a stem."""
    return " ".join(
        f"{random_text(rng, 12)} grubwix{rng.choice(suffixes)}" for _ in range(4)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    texts = [
        random_text(rng, rng.randint(3, 200)) + f" {_toxic_text(rng)}" * toxic
        for _, toxic in label_rows
    ]
    docs_df = create_documents_df(
        spark, [*map(Doc, range(300), texts), Doc(None, "no id"), Doc(300, None)]
    )
    labels_df = spark.createDataFrame(
        [
            *label_rows,
            *label_rows[:9],
            (0, 0),
            (1, None),
            (None, 1),
            (300, 0),
            (999, 1),
        ],
        LABELS,
    )
    return train_toxicity(docs_df, labels_df, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(size=weights.shape)
        for name, weights in gru.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    param_grads, input_grads = gru.ForwardPass(
        parameters, inputs, learning=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = gru.ForwardPass(parameters, inputs).logits @ logit_grads
        values += perturbation
        delta = gru.ForwardPass(parameters, inputs).logits @ logit_grads - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_held_out_accuracy(spark, sample):
    scored_df = (
        toxicity_scores(spark, sample)
        .where("held_out")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    confusion_matrix = row_multiset(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 25 * confusion_matrix[0, 1]
    )


def test_held_out_error_rate_is_close_to_label_noise(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = row_multiset(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
        <= 0.015 * confusion_matrix.total()
    )


def test_detects_insults_at_end_of_long_text_and_unseen_variants(spark, model):
    rng = Random(1)
    clean_text = random_text(rng, 40_000)
    docs = [
        Doc(1, clean_text),
        Doc(2, f"{clean_text} {_toxic_text(rng)}"),
        Doc(3, _toxic_text(rng, ["ZZ!", "y,"]).upper()),
    ]
    scores = dict(score_toxicity(create_documents_df(spark, docs), model).collect())
    assert scores[1] < 0.3 < min(scores[2], scores[3])


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(
    odd_docs, odd_rows, no_docs, model
):
    rows = score_toxicity(odd_docs, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc.doc_id for doc in odd_rows
    )
    assert all(0 <= row.score < 0.3 for row in rows)
    assert row_multiset(drop_toxic(odd_docs, model, 0.3)) == row_multiset(odd_docs)
    assert score_toxicity(no_docs, model).collect() == []


def test_empty_labels_produce_constant_low_score(spark, odd_docs):
    untrained_model = train_toxicity(odd_docs, spark.createDataFrame([], LABELS))
    ((score,),) = row_multiset(score_toxicity(odd_docs, untrained_model), "score")
    assert 0 < score < 0.1


def test_sampling_respects_limits_and_is_independent_of_partitioning(odd_docs):
    limits = SampleLimits(texts=20, bytes=2000)
    sampled = limits.draw(odd_docs.select(*text_digest_and_size()))
    assert sampled == limits.draw(
        odd_docs.repartition(7).select(*text_digest_and_size())
    )
    texts = fetch_texts(odd_docs, sampled).values()
    assert (
        0 < len(texts) == len(sampled) <= 20
        and sum(len(text.encode()) for text in texts) <= 2000
    )
