from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm.mixing import assign_cyclic_weights, mix, plan_mix
from tests.llm.corpus import words


def _expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_plan_approximates_source_targets_and_mix_matches_plan(odd_docs, odd_rows):
    weights = assign_cyclic_weights(odd_docs, (1, 2, 3))
    sizes = defaultdict(int)
    assert dict(weights.collect()) == {
        "Books": 1,
        "blank": 2,
        "web": 3,
        "é": 1,
        None: 2,
    }
    for doc in odd_rows:
        sizes[doc.source] += len(words(doc.text))

    plan = plan_mix(odd_docs, weights).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (d.doc_id, len(words(d.text))) for d in odd_rows
    )
    for source, target in _expected_targets(
        sizes, dict(weights.collect()), sum(sizes.values())
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.copies <= 3 and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )

    mixed = mix(odd_docs, weights)
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        mixed.columns == odd_docs.columns
        and Counter(row.doc_id for row in mixed.collect()) == planned_copies
    )


def test_samples_are_nested_match_budgets_and_are_independent_of_partitioning(spark):
    source = (
        F.when(F.col("id") % 50 == 0, "unwanted")
        .when(F.col("id") % 5 == 0, "small")
        .otherwise("hot")
    )
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), source.alias("source"), F.lit("a b").alias("text")
    )
    weights = spark.sql(
        "FROM VALUES ('hot', 1.0D), ('small', 1.0D) AS weights(source, weight)"
    )
    plan = plan_mix(docs, weights, shares=(0.1, 0.7)).toPandas()

    sampled_sizes = plan.groupby(["share", "source"]).taken.sum()
    assert sampled_sizes.to_dict() == {
        (share, name): 0 if name == "unwanted" else round(30_000 * share)
        for share, name in sampled_sizes.index
    }
    copies = plan.pivot(index="doc_id", columns="share", values="copies")
    assert (copies[0.1] <= copies[0.7]).all()
    repartitioned_copies = (
        plan_mix(docs.repartition(5), weights, shares=(0.7,))
        .toPandas()
        .set_index("doc_id")
        .copies
    )
    assert repartitioned_copies.sort_index().tolist() == copies[0.7].tolist()


def test_duplicate_rows_are_partially_sampled_to_meet_target(spark):
    is_duplicate = F.col("id") % 3 == 0
    docs = spark.range(3000, numPartitions=7).select(
        F.when(~is_duplicate, F.col("id")).alias("doc_id"),
        F.when(is_duplicate, "repeats").otherwise("varied").alias("source"),
        F.lit("a b").alias("text"),
    )
    weights = assign_cyclic_weights(docs, [1])
    plan = plan_mix(docs, weights, shares=(0.2, 1.0))
    assert plan.count() == 6000
    assert all(
        total == 3000 * share
        for share, _, total in plan.groupBy("share", "source").sum("taken").collect()
    )
    assert dict(mix(docs, weights).groupBy("source").count().collect()) == {
        "repeats": 1500,
        "varied": 1500,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, (1, 2, 3))).collect() == []
