"""Incremental merges into stored tables, with a cost that scales with the size of the changes.

In both merge strategies, ``combine`` aggregates to one row per key. It is first applied to the changes alone, so a
hot key is reduced to a single row before the join, and then again with only the stored rows that have matching keys.

Summary tables use copy-on-write. Fact tables are too large for that and use merge-on-read: changed rows are appended
to a small changes table, where they supersede the base rows, and are periodically compacted into the fact table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.lookups import (
    filter_matched,
    key_range_predicate,
    filter_by_keys,
)
from starloom.runtime.scratch import spooled
from starloom.runtime.sizes import estimate_size_bytes
from starloom.sources.store import Transaction, Snapshot
from starloom.sources.table import Table

CombineFn = Callable[[DataFrame], DataFrame]

# Compact the changes when they reach this fraction of the fact table's size, or after this many upserts.
FOLD_AT_SHARE = 0.1
FOLD_AFTER_UPSERTS = 100


def _collect_partition_names(table: Table, *dfs: DataFrame) -> list[str]:
    return [
        name
        for (name,) in union_all(dfs).select(table.slice_name()).distinct().collect()
    ]


def merge_into(
    txn: Transaction,
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    combine: CombineFn,
) -> None:
    """Merge changes into a summary table whose partitions are derived from its ``keys``, which may be null.

    Only affected partitions are rewritten, and their unmatched rows are copied unchanged.
    ``combine`` may drop a key whose rows cancel out.
    """
    if not txn.slices(table):
        txn.replace_slices(table, [], combine(changes))
        return
    with spooled(txn.spark, combine(changes), "changes") as combined:
        if affected_partitions := _collect_partition_names(table, combined):
            existing = txn.read(table, affected_partitions)
            join_condition = [existing[key].eqNullSafe(combined[key]) for key in keys]
            matched, unmatched = (
                existing.join(combined, join_condition, how)
                for how in ("left_semi", "left_anti")
            )
            txn.replace_slices(
                table,
                affected_partitions,
                combine(union_all([matched, combined])),
                unmatched,
            )


def get_changes_table(fact: Table) -> Table:
    """Return the table that holds the rows upserted since the fact table's last compaction."""
    return Table(f"{fact.name}_changes", f"{fact.ddl}, upsert_no int NOT NULL")


def _get_latest_changes(fact: Table, changes: DataFrame) -> DataFrame:
    return changes.groupBy(fact.key).agg(
        *(F.max_by(name, "upsert_no").alias(name) for name in fact.columns[1:])
    )


def read_current(
    snapshot: Snapshot, table: Table, keys: DataFrame | None = None
) -> DataFrame:
    """Read a table with all upserts applied, optionally filtered to ``keys``, which must have one row per key."""
    base, changes = snapshot.read(table), snapshot.read(get_changes_table(table))
    if keys is not None:
        in_range = key_range_predicate(keys, table.key)
        base, changes = (
            filter_matched(df.where(in_range), table.key, keys, table.key)
            for df in (base, changes)
        )
    if not snapshot.slices(get_changes_table(table)):
        return base
    return base.join(changes, table.key, "left_anti").unionByName(
        _get_latest_changes(table, changes)
    )


def read_current_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read every base table with :func:`read_current` and return the DataFrames keyed by table name."""
    tables = list(map(snapshot.table, snapshot.table_names()))
    changes_table_names = {get_changes_table(table).name for table in tables}
    return {
        table.name: read_current(snapshot, table)
        for table in tables
        if table.name not in changes_table_names
    }


def compact_changes(txn: Transaction, fact: Table) -> None:
    """Merge the upserted rows into the fact table's partitions and clear the changes table."""
    with spooled(
        txn.spark,
        _get_latest_changes(fact, txn.read(get_changes_table(fact))),
        "changes",
    ) as latest:
        partitions = _collect_partition_names(
            fact, latest, filter_by_keys(txn.read(fact), latest, fact.key)
        )
        txn.replace_slices(
            fact,
            partitions,
            latest,
            txn.read(fact, partitions).join(latest, fact.key, "left_anti"),
        )
    txn.clear(get_changes_table(fact))


def upsert(
    txn: Transaction, fact: Table, changes: DataFrame, combine: CombineFn
) -> None:
    """Upsert into a fact table by key. A change need not identify its row's partition, and may move it to another."""
    if not txn.slices(fact):
        txn.replace_slices(fact, [], combine(changes))
        return
    changes_table = get_changes_table(fact)
    upsert_no = len(txn.slices(changes_table)) + 1
    with spooled(txn.spark, combine(changes), "changes") as combined:
        if combined.isEmpty():
            return
        merged = combine(union_all([read_current(txn, fact, combined), combined]))
        txn.replace_slice(
            changes_table,
            str(upsert_no),
            merged.withColumn("upsert_no", F.lit(upsert_no)),
        )
    size_limit_reached = estimate_size_bytes(
        txn.read(changes_table)
    ) >= FOLD_AT_SHARE * estimate_size_bytes(txn.read(fact))
    if size_limit_reached or upsert_no >= FOLD_AFTER_UPSERTS:
        compact_changes(txn, fact)
