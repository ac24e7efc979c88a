import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.outliers import Feature, chi_square_quantile, with_robust_distance
from starloom.llm.quality import assess_quality
from starloom.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import Doc, words
from tests.support.compare import row_multiset

COUNTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _brute_force(doc: Doc) -> tuple:
    text, tokens = doc.text or "", words(doc.text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc.doc_id,
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_statistics_match_brute_force_and_every_row_is_classified(odd_docs, odd_rows):
    rows = assess_quality(odd_docs).collect()
    assert Counter(tuple(row[name] for name in COUNTS) for row in rows) == Counter(
        map(_brute_force, odd_rows)
    )
    assert all(row.kept is False for row in rows if row.base_failed)
    assert all(
        row.kept
        for row in rows
        if not row.base_failed and row.doc_id in [*range(130), 203]
    )


def test_quality_predictions_match_labels(spark, sample):
    predicted = quality_verdicts(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    confusion = row_multiset(predicted.where("NOT base_failed"), "quality", "kept")
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.25 * confusion[0, False]
    )


def test_distances_are_per_group_and_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    transform = np.array([[1.0, 0.9], [0.0, 0.3]])
    whitened = rng.normal(size=(4000, 2))
    outliers = rng.normal([2, -2], 0.1, (1000, 2))
    points = np.vstack([whitened @ transform, outliers, 100 + 5 * whitened])
    groups = ["dirty"] * 5000 + [None] * 4000
    df = spark.createDataFrame(
        pa.table([np.arange(9000), groups, *points.T], ["id", "kind", "a", "b"])
    )
    features = [Feature(F.col(name), floor=0.01) for name in "ab"]
    distances = (
        with_robust_distance(df, ["kind"], features, F.lit(True))
        .toPandas()
        .sort_values("id")
        .distance.values
    )

    centred = points[:5000] - points[:5000].mean(axis=0)
    mahalanobis = np.sqrt(
        (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1)
    )
    assert (
        mahalanobis[4000:].max() < 3
        and distances[4000:5000].min() > 6 > distances[:4000].max()
    )
    assert distances[5000:] == pytest.approx(
        np.linalg.norm(whitened, axis=1), rel=0.1, abs=0.1
    )


@pytest.mark.parametrize(
    ("chance", "freedom", "value"),
    [(0.95, 1, 3.841), (0.975, 6, 14.449), (0.5, 2, 1.386)],
)
def test_chi_square_quantiles_match_reference_values(chance, freedom, value):
    assert chi_square_quantile(chance, freedom) == pytest.approx(value, abs=1e-3)


def test_empty_input_returns_no_rows(no_docs):
    assert assess_quality(no_docs).collect() == []
