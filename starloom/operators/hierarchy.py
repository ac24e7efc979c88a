"""Traversal of parent-child hierarchies by pointer doubling, supporting arbitrary depth and cycles.

Each iteration doubles the distance traversed from every node, so a chain of a million edges takes twenty iterations.
The transitive closure, which grows quadratically with depth, is never materialized.

The state of each ``node`` holds the ``ancestor`` reached after ``steps`` hops and the ``lowest`` id visited.
``cycle`` is the lowest id on the second half of the path. For a node whose path enters a cycle, it converges
to the id of that cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import sum_columns
from starloom.operators.frames import union_all
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize


def _init_ancestors(edges: DataFrame) -> DataFrame:
    return edges.select(
        "node",
        F.coalesce("parent", "node").alias("ancestor"),
        F.isnotnull("parent").cast("bigint").alias("steps"),
        F.col("parent").alias("lowest"),
        F.col("parent").alias("cycle"),
        F.lit(True).alias("lowered"),
    )


def _jump_ancestors(state: DataFrame, distance: int) -> DataFrame:
    """Advance each node that has traversed the full ``distance`` to its ancestor's ancestor."""
    ancestor_state = state.selectExpr(
        "node AS ancestor", "ancestor AS next", "steps AS more", "lowest AS cycle"
    )
    active = state.where(F.col("steps") == distance).select(
        "node", "ancestor", "steps", "lowest"
    )
    advanced = lookup(active, ancestor_state, "ancestor").selectExpr(
        "node",
        "next AS ancestor",
        "steps + more AS steps",
        "least(lowest, cycle) AS lowest",
        "cycle",
        "cycle < lowest AS lowered",
    )
    return advanced.unionByName(state.where(F.col("steps") < distance))


class Hierarchy:
    """Trees and cycles defined by ``edges``, which has one row per ``node`` with another node or null as ``parent``.

    Traversal stops when the set of reached ancestors no longer shrinks (only cycle nodes remain in it)
    and no node finds a lower id, so that each cycle is identified by its lowest id.
    """

    def __init__(self, edges: DataFrame):
        state, distance = _init_ancestors(edges), 1
        jumps: list[tuple[DataFrame, int]] = []
        while True:
            state = materialize(state, "hierarchy")
            active = state.where(F.col("steps") == distance)
            num_ancestors, num_updated = active.agg(
                F.count_distinct("ancestor"), F.count_if("lowered")
            ).first()
            if num_ancestors == 0 or (
                jumps and num_ancestors == jumps[-1][1] and not num_updated
            ):
                break
            jumps.append((active.select("node", "ancestor"), num_ancestors))
            state = _jump_ancestors(state, distance)
            distance = 2 * distance

        # Skip jumps that reach only cycle nodes, since they do not affect the totals of nodes outside cycles.
        self._jumps = [
            jump for jump, num_reached in jumps if num_reached > num_ancestors
        ]
        self._has_cycles = num_ancestors > 0
        self._endless = active
        self._rooted = state.where(F.col("steps") < distance)

    def rooted(self) -> DataFrame:
        """Return each ``node`` with its root (``top``) and ``depth``, excluding nodes in or below a cycle."""
        return self._rooted.selectExpr("node", "ancestor AS top", "steps AS depth")

    def subtree_totals(self, values: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Sum ``value`` over each ``node`` and its descendants, per ``by`` group.

        After the jump of n hops, a node's total covers all descendants fewer than 2n hops away. The result
        is undefined for nodes in a cycle; use :meth:`team_totals` to handle those.
        """
        totals = values.groupBy("node", *by).agg(*sum_columns("value"))
        for jump in self._jumps:
            propagated = totals.join(jump, "node", "left").withColumn(
                "node", F.explode(F.array("node", "ancestor"))
            )
            totals = (
                propagated.where("node IS NOT NULL")
                .groupBy("node", *by)
                .agg(*sum_columns("value"))
            )
        return totals

    def team_totals(self, values: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Like :meth:`subtree_totals`, but a cycle node's total counts every node in or below its cycle once."""
        totals = self.subtree_totals(values, by)
        if not self._has_cycles:
            return totals
        cycle_nodes = self._endless.selectExpr("ancestor AS node", "cycle").distinct()
        cycle_values = values.join(self._endless.select("node", "cycle"), "node")
        cycle_totals = cycle_values.groupBy("cycle", *by).agg(*sum_columns("value"))
        cycle_node_totals = lookup(cycle_nodes, cycle_totals, "cycle", "inner").drop(
            "cycle"
        )
        return union_all(
            [totals.join(cycle_nodes, "node", "left_anti"), cycle_node_totals]
        )
