"""Tests for the operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starloom.operators import keys
from starloom.operators.components import connected_components
from starloom.operators.frames import count_rows_by_label
from starloom.operators.hierarchy import Hierarchy
from starloom.operators.intervals import (
    max_covering_rank,
    with_covered_until,
    without_overlaps,
)
from starloom.operators.lookups import count_key_references
from starloom.operators.quantiles import with_median_values
from tests.support.compare import assert_rows, collect_rows


def test_sequence_keys_are_ordered_and_contiguous_across_partitions(spark):
    num_rows = 400_000
    dense_or_sparse_id = F.when(F.col("id") % 3 == 0, F.col("id") + 2**40).otherwise(
        F.xxhash64("id")
    )
    members = spark.range(num_rows).select(dense_or_sparse_id.alias("member"))
    numbered = keys.with_sequence(
        members, "key", ["member"], first=10**15
    ).withColumn("task", F.spark_partition_id())

    rows = sorted(collect_rows(numbered, "member", "key", "task"))
    assert [key for _, key, _ in rows] == list(range(10**15, 10**15 + num_rows))
    assert max(Counter(task for _, _, task in rows).values()) < num_rows / 3


def test_sequence_keys_distinguish_ids_beyond_double_precision(spark):
    num_rows = 3_000_000
    members = (
        spark.range(num_rows)
        .select(2**63 - 1 - F.col("id"), num_rows - F.col("id"))
        .toDF("member", "expected")
    )
    numbered = keys.with_sequence(members, "key", ["member"]).withColumn(
        "task", F.spark_partition_id()
    )
    match_count, last_task = numbered.agg(
        F.count_if(F.col("key") == F.col("expected")), F.max("task")
    ).first()
    assert match_count == num_rows and last_task > 0


def test_count_rows_by_label_includes_empty_dataframes(spark):
    assert_rows(
        count_rows_by_label("name", {"some": spark.range(3), "none": spark.range(0)}),
        [("some", 3), ("none", 0)],
    )


def test_count_key_references_reports_null_orphaned_duplicate_and_unused_keys(spark):
    facts = spark.createDataFrame([(1, 1), (1, 2), (None, 2)], "a int, b bigint")
    parents = {
        "a": spark.createDataFrame([(1,), (1,), (2,)], "id int"),
        "b": spark.range(1, 2),
    }
    expected = [
        ("a", None, 1, 0),
        ("a", 1, 2, 2),
        ("a", 2, 0, 1),
        ("b", 1, 1, 1),
        ("b", 2, 2, 0),
    ]
    assert_rows(count_key_references(facts, parents), expected)


def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        group: rng.choices([None, -2, 0, 1, 5, 8], k=rng.randrange(1, 9))
        for group in range(60)
    }
    df = spark.createDataFrame(
        [(group, value) for group in groups for value in groups[group]],
        "name int, value int",
    )
    histogram = df.groupBy("name", "value").count()
    medians = (
        with_median_values(histogram, ["name"], "value", "count")
        .groupBy("name")
        .avg("middle")
    )

    non_null = {
        group: [value for value in values if value is not None]
        for group, values in groups.items()
    }
    assert_rows(
        medians,
        [
            (group, statistics.median(values) if values else None)
            for group, values in non_null.items()
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(300, 600)),
        (7000, 7000),
        (7001, None),
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]

    components = {}
    for src, dst in edges:
        if dst not in (None, src):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert_rows(
        actual, [(node, min(component)) for node, component in components.items()]
    )


def _ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def _random_parents(num_nodes: int) -> dict:
    rng = random.Random(0)
    return {
        node: None if rng.random() < 0.03 else rng.randrange(num_nodes)
        for node in range(num_nodes)
    }


@pytest.mark.parametrize(
    "parents",
    [
        {node: node - 1 if node else None for node in range(70)},
        {
            0: 36,
            **{node: node - 1 for node in range(1, 60)},
            100: 100,
            101: 100,
            102: 103,
            103: 102,
            104: None,
        },
        _random_parents(150),
    ],
    ids=["chain", "cycles", "random"],
)
def test_hierarchy_handles_arbitrary_depth_and_cycles(spark, parents):
    hierarchy = Hierarchy(
        spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    )
    paths = {node: _ancestor_path(parents, node) for node in parents}
    rooted = [
        (node, path[-1], len(path) - 1)
        for node, path in paths.items()
        if parents[path[-1]] is None
    ]
    assert_rows(hierarchy.rooted(), rooted)

    values = [(node, node % 2, node * node + 1) for node in parents if node % 5]
    totals = Counter()
    for node, kind, value in values:
        totals.update({(manager, kind): value for manager in paths[node]})
    actual = hierarchy.team_totals(
        spark.createDataFrame(values, "node bigint, kind int, value bigint"),
        by=("kind",),
    )
    assert_rows(actual, [(*key, value) for key, value in totals.items()])


def _random_periods(rng: random.Random) -> list[tuple]:
    """Generate (owner, start, end, rank) periods around 1970, where epoch day numbers change sign."""
    periods = []
    for _ in range(400):
        start = date(1969, 6, 1) + timedelta(days=rng.randrange(400))
        length = (
            rng.choice([-3, 0, 1, 1, 2, 3, 8, 31, 64, 200])
            if rng.random() < 0.98
            else 2_900_000
        )
        periods.append(
            (
                rng.randrange(8),
                start,
                start + timedelta(days=length),
                rng.randrange(1000),
            )
        )
    return periods + periods[:20]


def test_max_covering_rank_returns_highest_rank_per_day(spark):
    periods = _random_periods(random.Random(0))
    days = [
        (owner, date(1969, 5, 20) + timedelta(days=offset))
        for owner in range(9)
        for offset in range(450)
    ]
    actual = max_covering_rank(
        spark.createDataFrame(
            periods, "owner int, from_date date, to_date date, rank int"
        ),
        spark.createDataFrame(days * 2, "owner int, day date"),
        ["owner"],
        F.col("rank"),
        asked=F.count("*"),
    )

    def expected_rank(owner, day):
        return max(
            (
                rank
                for key, start, end, rank in periods
                if key == owner and start <= day < end
            ),
            default=None,
        )

    assert_rows(
        actual, [(owner, day, expected_rank(owner, day), 2) for owner, day in days]
    )


def test_with_covered_until_returns_max_end_of_preceding_periods(spark):
    periods = [period[:3] for period in _random_periods(random.Random(1))]
    actual = with_covered_until(
        spark.createDataFrame(periods, "owner int, from_date date, to_date date"),
        ["owner"],
    )

    def max_preceding_end(period):
        return max(
            (other[2] for other in periods if other[0] == period[0] and other < period),
            default=None,
        )

    assert_rows(
        actual, [(*period, max_preceding_end(period)) for period in set(periods)]
    )


def test_without_overlaps_covers_each_position_exactly_once(spark):
    rng = random.Random(0)
    intervals = [
        (rng.randrange(20), rng.randrange(40), rng.randrange(40)) for _ in range(120)
    ]
    trimmed = without_overlaps(
        spark.createDataFrame(intervals, "owner int, start int, stop int"), ["owner"]
    )

    def expand_positions(rows):
        covered = defaultdict(list)
        for owner, start, stop in rows:
            covered[owner].extend(range(start, stop))
        return [(owner, position) for owner in covered for position in covered[owner]]

    assert sorted(expand_positions(collect_rows(trimmed))) == sorted(
        set(expand_positions(intervals))
    )
