from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from starloom.llm.pigeonring import find_spanning_edges, has_viable_chain
from starloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import lower_words


def _fingerprint(text: str | None) -> int:
    tokens = lower_words(text)
    shingles = (
        [tokens[start : start + 3] for start in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _near_duplicate_groups(fingerprints: set[int], max_distance: int) -> dict:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )
    return _connected_components(fingerprints, pairs)


@pytest.fixture(scope="module")
def expected(odd_rows) -> list[tuple]:
    doc_hashes = [(doc.doc_id, _fingerprint(doc.text)) for doc in odd_rows]
    groups = _near_duplicate_groups({simhash for _, simhash in doc_hashes}, 3)
    assert any(len(group) > 1 for group in groups.values())
    docs_with_id = [
        (doc_id, simhash) for doc_id, simhash in doc_hashes if doc_id is not None
    ]
    return [
        (
            doc_id,
            simhash,
            min(
                (
                    other_id
                    for other_id, other in docs_with_id
                    if other in groups[simhash]
                ),
                default=None,
            ),
        )
        for doc_id, simhash in doc_hashes
    ]


def test_near_duplicate_groups_match_brute_force(odd_docs, expected):
    rows = find_near_duplicate_groups(odd_docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs, expected):
    deduplicated = drop_near_duplicates(odd_docs)
    rows = deduplicated.collect()
    assert deduplicated.columns == odd_docs.columns and set(rows) <= set(
        odd_docs.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _, min_id in set(expected) if doc_id == min_id
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 60), (5, 2048)])
def test_spanning_edges_match_all_pairs_components_even_with_split_buckets(
    spark, distance, max_bucket
):
    rng = Random(distance)
    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints += centre ^ flip_mask, rng.choice(fingerprints) ^ flip_mask
    distinct = set(fingerprints)
    signed = np.array(list(distinct), np.uint64).view(np.int64)
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), distance, max_bucket
    ).collect()
    assert _connected_components(
        distinct, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == _near_duplicate_groups(distinct, distance)


def test_chain_filter_keeps_close_pairs_and_prunes_pigeonhole_false_positives():
    rng = Random(0)
    close_diffs = np.array(
        [sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(2000)],
        np.uint64,
    )
    assert (
        len(
            {
                pair
                for start in range(4)
                for pair in has_viable_chain(close_diffs, np.full(2000, start), 3)
            }
        )
        == 2000
    )
    over_budget_diffs = np.array([0b11 << 16, 1 << 16 | 0b11 << 32], np.uint64)
    assert len(has_viable_chain(over_budget_diffs, np.zeros(2, int), 3)) == 0


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
