"""Declarative validation rules. Unlike standalone SQL queries, all rules on a table share a single scan."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookups import count_key_references, lookup
from starloom.operators.skew import HotKeyProfile
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import fits_broadcast
from starloom.sources.table import Table
from starloom.warehouse.integrity import out_of_range_conditions
from starloom.warehouse.tables import DIMENSIONS


@dataclass(frozen=True)
class ParentDimension:
    """A dimension referenced by the checked rows. ``held_as`` names the foreign key if its name differs.

    For example, joining ``dim_address`` adds ``address_found`` (null if unmatched) and ``address_<attribute>``
    for each attribute. The dimension is grouped by key first, so duplicate keys cannot inflate a failure count.
    """

    dimension: Table
    attributes: tuple[str, ...] = ()
    held_as: str | None = None

    @property
    def key(self) -> str:
        return self.held_as or self.dimension.key

    @property
    def role(self) -> str:
        return self.dimension.key.removesuffix("_key")

    @property
    def found(self) -> str:
        return f"{self.role}_found"

    @property
    def aggregates(self) -> list[str]:
        return [
            f"max(true) AS {self.found}",
            *(f"min({name}) AS {self.role}_{name}" for name in self.attributes),
        ]

    @property
    def join_sql(self) -> str:
        columns = ", ".join(self.aggregates)
        subquery = f"SELECT {self.dimension.key} AS {self.key}, {columns} FROM {self.dimension.name} GROUP BY 1"
        return f"LEFT JOIN ({subquery}) USING ({self.key})"

    def read(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        dimension_df = tables[self.dimension.name].withColumnRenamed(
            self.dimension.key, self.key
        )
        return dimension_df.groupBy(self.key).agg(*map(F.expr, self.aggregates))


@dataclass(frozen=True)
class RuleScope:
    """A rule's input: a table's rows or, with ``by_key``, one row per key with its row count in ``copies``."""

    table: Table
    by_key: bool = False

    @property
    def sql(self) -> str:
        name, key = self.table.name, self.table.key
        return (
            f"(SELECT {key}, count(*) AS copies FROM {name} GROUP BY {key})"
            if self.by_key
            else name
        )

    def read(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        df = tables[self.table.name]
        return (
            df.groupBy(self.table.key).agg(F.count("*").alias("copies"))
            if self.by_key
            else df
        )


@dataclass(frozen=True)
class Rule:
    """A validation rule. A row fails if the SQL condition ``fails_when`` is true; a null result passes."""

    name: str
    description: str
    category: str
    severity: str
    rows: RuleScope
    fails_when: str
    parents: tuple[ParentDimension, ...] = ()

    @property
    def logic(self) -> str:
        """The SQL query that counts this rule's failures, as stored in the registry."""
        from_clause = " ".join(
            [self.rows.sql, *(parent.join_sql for parent in self.parents)]
        )
        return f"SELECT count(*) FROM {from_clause} WHERE {self.fails_when}"


def _with_large_parent_flags(
    table: Table,
    key_profile: HotKeyProfile,
    parents: Sequence[ParentDimension],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add the ``found`` flags for parent dimensions that are too large to broadcast.

    A single aggregation finds the orphan keys. A healthy warehouse has few, so joining them instead of each full
    dimension saves one shuffle per parent. Fact tables are much larger than their dimensions, so they are
    prefiltered by key range with :func:`out_of_range_conditions` before aggregating.
    """
    parent_keys = {
        parent.key: tables[parent.dimension.name]
        .select(parent.dimension.key)
        .toDF(parent.key)
        for parent in parents
    }
    df = key_profile.rows
    candidates = (
        df
        if table in DIMENSIONS
        else df.where(
            reduce(operator.or_, out_of_range_conditions(parent_keys).values())
        )
    )
    all_orphan_keys = materialize(
        count_key_references(candidates, parent_keys).where("members = 0"),
        "dangling-keys",
    )
    for parent in parents:
        orphan_keys = all_orphan_keys.where(
            F.col("key_column") == parent.key
        ).selectExpr(f"key AS {parent.key}", "true AS dangles")
        is_found = F.when(F.isnotnull(parent.key) & F.isnull("dangles"), True)
        df = (
            lookup(df, orphan_keys, parent.key, origin=key_profile)
            .withColumn(parent.found, is_found)
            .drop("dangles")
        )
    return df


def count_failures(
    rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> tuple[int, list[int]]:
    """Count the rows checked and each rule's failures in one pass. All rules must share the same scope."""
    df = rules[0].rows.read(tables)
    parent_dfs = {
        parent: parent.read(tables) for rule in rules for parent in rule.parents
    }
    key_profile = HotKeyProfile(df, *(parent.key for parent in parent_dfs))
    if large_parents := [
        parent
        for parent in parent_dfs
        if not parent.attributes and not fits_broadcast(parent_dfs[parent])
    ]:
        df = _with_large_parent_flags(
            rules[0].rows.table, key_profile, large_parents, tables
        )
    for parent in (parent for parent in parent_dfs if parent not in large_parents):
        df = lookup(df, parent_dfs[parent], parent.key, origin=key_profile)
    checked_count, *failure_counts = df.agg(
        F.count("*"), *(F.count_if(F.expr(rule.fails_when)) for rule in rules)
    ).first()
    return checked_count, failure_counts
