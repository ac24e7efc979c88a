"""Connected components by local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018). Each
iteration merges every node into the node with the lowest hash within two hops. A star collapses in one iteration, a
path shrinks to about a third, and completed components drop out, so the work decreases geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return materialize(
        edges.where("one <> other").select(*endpoints).distinct(), "edges"
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``). The hash is one-to-one on ids, so there are no ties."""

    def select_min_by_hash(df: DataFrame, candidate_col: str, by: str) -> DataFrame:
        return df.groupBy(by).agg(
            F.min_by(candidate_col, F.xxhash64(F.lit(seed), candidate_col)).alias(
                "leader"
            )
        )

    adjacency = edges.selectExpr(
        "stack(4, one, other, other, one, one, one, other, other) AS (node, neighbour)"
    )
    candidates = lookup(
        adjacency, select_min_by_hash(adjacency, "node", by="neighbour"), "neighbour"
    )
    return materialize(select_min_by_hash(candidates, "leader", by="node"), "leaders")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for end in ("one", "other"):
        edges = (
            lookup(edges, representatives.toDF(end, "leader"), end)
            .drop(end)
            .withColumnRenamed("leader", end)
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the lowest node id in the component.

    ``edges`` has the integer node id columns ``one`` and ``other``.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        contractions.append(_choose_representatives(edges, seed=len(contractions)))
        edges = _normalize_edges(_contract_edges(edges, contractions[-1]))
    if not contractions:
        return edges.toDF("node", "component")

    # Resolve labels in reverse, joining each mapping to a smaller one instead of joining all nodes to every mapping.
    labels = contractions.pop()
    for representatives in reversed(contractions):
        joined = lookup(representatives, labels.toDF("leader", "final"), "leader")
        labels = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    labels = materialize(labels, "components") if contractions else labels
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, "leader").select("node", "component")
