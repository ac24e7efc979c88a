import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.words import TokenizedTexts, hash_strings, rolling_hashes
from starloom.llm.workers import iter_chunks, prepare, make_text_udf
from tests.llm.corpus import words

TEXTS = st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85 ", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert tokenized.joined().to_pylist() == [" ".join(words(text)) for text in texts]


def test_rolling_hash_matches_polynomial_hash_of_window():
    values = np.random.default_rng(0).integers(2**64, size=40, dtype=np.uint64)
    expected = [
        sum(int(values[start + offset]) * 12345**offset for offset in range(7)) % 2**64
        for start in range(34)
    ]
    assert rolling_hashes(values, np.arange(34), 7, 12345).tolist() == expected


def test_chunks_cover_batch_and_respect_size_limits():
    texts = pa.array(["x" * size for size in [0] * 30 + [500, 3, 60, 60, 60, 1]])
    chunks = [
        texts[chunk_slice].to_pylist()
        for chunk_slice in iter_chunks(texts, max_bytes=100, max_rows=10)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(
        len(chunk) <= 10 and sum(map(len, chunk[:-1])) <= 100 for chunk in chunks
    )


def test_udf_hash_matches_spark_and_handles_invalid_utf8(spark):
    # The last value is deliberately invalid UTF-8.
    texts_df = prepare(spark).sql(
        "SELECT explode(array('a b é', '', string(X'61FF62'))) AS text"
    )
    hashes_df = texts_df.select(
        make_text_udf(
            lambda chunk: pa.array(hash_strings(chunk).view(np.int64)), "long"
        )("text"),
        F.xxhash64(F.make_valid_utf8("text")),
    )
    assert all(udf_hash == spark_hash for udf_hash, spark_hash in hashes_df.collect())
