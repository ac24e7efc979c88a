import math
from collections import Counter, defaultdict
from random import Random

import pytest

from starloom.llm.likelihood import score_likelihood, train_language_model
from tests.llm.corpus import Doc, create_documents_df, lower_words, random_text


class ReferencePpm:
    """Byte-level reference implementation of PPM, using escape method C with exclusion."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for backoff in range(order + 1):
                    self.followers[context[backoff:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + " ".join(lower_words(text)).encode() + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def chance(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.followers.get(context[backoff:]):
                total = sum(
                    count
                    for candidate, count in counts.items()
                    if candidate not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob, excluded = (
                    escape_prob * len(counts) / total,
                    excluded | counts.keys(),
                )
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.chance(*event)) * count
            for event, count in Counter(self.events(text)).items()
        )


@pytest.mark.parametrize(
    ("order", "head_rows"),
    [(4, 300), (2, 2**20)],
    ids=["mostly joined", "all broadcast"],
)
def test_scores_match_reference_implementation(odd_docs, odd_rows, order, head_rows):
    train_texts = [
        doc.text for doc in odd_rows if doc.doc_id is not None and doc.doc_id % 3 == 0
    ]
    reference = ReferencePpm(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc: Doc) -> tuple:
        freqs = [counts[token] for token in [*lower_words(doc.text), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in freqs
        )
        return (
            doc.doc_id,
            len(freqs),
            sum(count > 0 for count in freqs),
            unigram_score,
            reference.score(doc.text),
        )

    def sort_and_flatten(rows) -> list:
        return [
            value or 0
            for row in sorted(rows, key=lambda row: str(row[:3]))
            for value in row
        ]

    model = train_language_model(odd_docs.where("doc_id % 3 = 0"), order, head_rows)
    assert (model.train_tokens, model.vocabulary) == (counts.total(), len(counts))
    assert len(model.trie.head.value.columns["key"]) <= head_rows
    scored = map(tuple, score_likelihood(odd_docs, model).collect())
    assert sort_and_flatten(scored) == pytest.approx(
        sort_and_flatten(map(build_expected_row, odd_rows)), rel=1e-9
    )


def test_untrained_model_is_uniform_over_bytes_and_empty_input_returns_no_rows(
    spark, no_docs
):
    model = train_language_model(no_docs)
    text = random_text(Random(0), 9)
    (row,) = score_likelihood(
        create_documents_df(spark, [Doc(1, text)]), model
    ).collect()
    assert tuple(row) == pytest.approx(
        (1, 10, 0, 0.0, -(len(text) + 1) * math.log10(256))
    )
    assert score_likelihood(no_docs, model).collect() == []
