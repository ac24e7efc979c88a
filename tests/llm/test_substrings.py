from collections import Counter
from itertools import groupby

import pytest

from starloom.crosscheck import load_job_sql
from starloom.llm import blocks
from starloom.llm.queries import repeated_passages
from starloom.llm.substrings import remove_repeated_passages
from tests.llm.corpus import Doc, words
from tests.support.compare import diff_against_duckdb


def _brute_force(docs: list[Doc], width: int):
    def get_ngrams(doc: Doc) -> list[str]:
        tokens = words(doc.text) if doc.doc_id is not None else []
        return [
            " ".join(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    min_doc_ids = {}
    for doc in docs:
        for ngram in get_ngrams(doc):
            min_doc_ids[ngram] = min(doc.doc_id, min_doc_ids.get(ngram, doc.doc_id))
    for doc in docs:
        tokens = words(doc.text)
        removed_mask = [False] * len(tokens)
        for start, ngram in enumerate(get_ngrams(doc)):
            if min_doc_ids[ngram] < doc.doc_id:
                removed_mask[start : start + width] = [True] * width
        spans = [
            list(indices)
            for is_removed, indices in groupby(
                range(len(tokens)), removed_mask.__getitem__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        yield doc.doc_id, len(tokens), sum(removed_mask), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), deduplicated_text


@pytest.mark.parametrize(
    ("width", "fan_out"), [(2, blocks.FAN_OUT), (50, blocks.FAN_OUT), (50, 4)]
)
def test_passage_removal_matches_brute_force(
    odd_docs, odd_rows, monkeypatch, width, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rows = remove_repeated_passages(odd_docs, width).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row.text) for row in rows
    )
    assert actual == Counter(_brute_force(odd_rows, width))
    assert any(0 < row.n_removed < row.n_words for row in rows)


def test_query_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.001")
    assert (
        diff_against_duckdb(
            repeated_passages(spark, data_dir),
            data_dir,
            load_job_sql(repeated_passages),
        )
        == {}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
