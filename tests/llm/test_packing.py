import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.layouts import build_linear_groups, plan_layouts
from starloom.llm.packing import assemble_sequences, pack, build_token_chunks
from starloom.llm.tokens import TOKEN_ID_DTYPE, CachingTokenizer
from tests.support.work import rows_handled

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　",
    "  ",
    "'s",
    "'",
    "the",
    "É",
    "42",
    "?!",
    "🙂",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder() -> CachingTokenizer:
    return CachingTokenizer(TOKENIZER_FILE.read_text())


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_caching_tokenizer_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    assert build_linear_groups({9: 1, 8: 4, 5: 3, 4: 1}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 2, 5: 1},
        5: {5: 2, 4: 1},
    }


@given(
    st.dictionaries(st.integers(1, 40), st.sampled_from([1, 2, 7, 1000, 10**11])),
    st.integers(1, 12),
)
@settings(deadline=None, database=None)
def test_plan_places_every_chunk_once_within_capacity(length_counts, num_groups):
    placed_counts = Counter()
    for layout in plan_layouts(length_counts, 40, num_groups, 0.2):
        assert 0 < layout.used <= 40 and layout.sequences > 0
        for length, count in layout.runs:
            placed_counts[length] += count * layout.sequences
    assert placed_counts == length_counts


def test_plan_is_optimal_on_best_fit_eleven_ninths_worst_case():
    length_counts = {516: 600, 264: 600, 260: 600, 248: 1200}
    assert (
        sum(layout.sequences for layout in plan_layouts(length_counts, 1024, 250, 0.2))
        == 900
    )


def test_documents_round_trip_through_packed_sequences(odd_docs, odd_rows, tokenizer):
    chunks = build_token_chunks(odd_docs, TOKENIZER_FILE, end_id=2, capacity=256)
    packed = pack(
        chunks.withColumns({"offset": F.lit("old"), "serial": F.lit("extra")}),
        capacity=256,
    )
    rows = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    expected = Counter()
    for doc in odd_rows:
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -256))):
            expected[
                doc.doc_id,
                chunk_index,
                max(0, end - 256),
                tuple(ids[max(0, end - 256) : end]),
            ] += 1

    actual, seq_lengths = Counter(), defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id] and row.serial == "extra"
        seq_lengths[row.sequence_id] += row.length
        ids = np.frombuffer(sequences[row.sequence_id].ids, TOKEN_ID_DTYPE)[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
    assert actual == expected
    assert max(seq_lengths.values()) == 256 and len(seq_lengths) <= 1.02 * math.ceil(
        sum(seq_lengths.values()) / 256
    )


def test_assigns_slots_without_shuffling_chunks(spark):
    chunks = spark.range(60_000, numPartitions=4).select(
        F.expr("IF(id % 3 = 0, 1024, 1 + id % 50) AS length")
    )
    with rows_handled(spark) as row_counts:
        packed = pack(chunks).toArrow()
    assert len(packed.group_by(["sequence_id", "offset"]).aggregate([])) == 60_000
    assert row_counts["shuffled"] < 1000


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.sql("SELECT explode(array(5, 0, NULL, 2000)) AS length"))


def test_empty_input_returns_no_rows(no_docs):
    assert pack(build_token_chunks(no_docs, TOKENIZER_FILE, end_id=2)).collect() == []
