"""Test that merges match a full rebuild and that their cost scales with the size of the change."""

import random
from collections import Counter

from pyspark.sql import functions as F

from starloom.operators import merge
from starloom.operators.merge import (
    get_changes_table,
    read_current_tables,
    merge_into,
    read_current,
    upsert,
)
from starloom.sources.table import Table
from tests.support.compare import assert_rows
from tests.support.work import rows_handled

LARGE_MONTH_ROWS = 100_000
FACT = Table("fact", "id bigint, month int, amount bigint", slice_by="month")


def _aggregate_by_id(rows):
    return rows.groupBy("id").agg(
        F.max("month").alias("month"), F.sum("amount").alias("amount")
    )


def _entries(spark, count: int):
    return spark.range(0, LARGE_MONTH_ROWS, LARGE_MONTH_ROWS // count).selectExpr(
        "id", "1 AS month", "1L AS amount"
    )


def test_merge_rewrites_only_affected_partitions(spark, store):
    table = Table("counts", "month int, amount bigint", slice_by="month")

    def sum_by_month(rows):
        return (
            rows.groupBy("month")
            .agg(F.sum("amount").alias("amount"))
            .where("amount <> 0")
        )

    def apply_changes(*changes):
        with store.draft() as txn:
            merge_into(
                txn,
                table,
                spark.createDataFrame(changes, table.ddl),
                ["month"],
                sum_by_month,
            )
        return txn.slices(table)

    before = apply_changes((1, 5), (2, 5), (3, 5), (None, 5))
    after = apply_changes((2, 1), (2, 1), (3, -5), (4, 1), (None, 1))
    assert_rows(store.read(table), [(1, 5), (2, 7), (4, 1), (None, 6)])
    assert after["1"] == before["1"] and after["2"] != before["2"] and "3" not in after


def test_small_merge_does_not_shuffle_large_partition(spark, store):
    store.replace(FACT, _entries(spark, LARGE_MONTH_ROWS))
    with rows_handled(spark) as row_counts, store.draft() as txn:
        merge_into(txn, FACT, _entries(spark, 10), ["id"], _aggregate_by_id)
    assert row_counts["shuffled"] < 200 and row_counts["written"] >= LARGE_MONTH_ROWS
    assert_rows(
        store.read(FACT).groupBy("amount").count(),
        [(1, LARGE_MONTH_ROWS - 10), (2, 10)],
    )


def test_small_upsert_does_not_shuffle_or_rewrite_large_partition(spark, store):
    store.replace(FACT, _entries(spark, LARGE_MONTH_ROWS))
    with rows_handled(spark) as row_counts, store.draft() as txn:
        upsert(txn, FACT, _entries(spark, 10), _aggregate_by_id)
        upsert(txn, FACT, _entries(spark, 5), _aggregate_by_id)
    assert row_counts["shuffled"] < 200 and 0 < row_counts["written"] < 200

    tables = read_current_tables(store.snapshot())
    assert list(tables) == [FACT.name]
    assert_rows(
        tables[FACT.name].groupBy("amount").count(),
        [(1, LARGE_MONTH_ROWS - 10), (2, 5), (3, 5)],
    )


def test_compaction_preserves_rows_even_when_they_move_between_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merge, "FOLD_AT_SHARE", 1000)
    monkeypatch.setattr(merge, "FOLD_AFTER_UPSERTS", 3)
    rng = random.Random(0)
    months = Counter()
    amounts = Counter()
    pending_counts = []
    for batch_index in range(5):
        changes = [
            (rng.randrange(20), rng.randint(1, 2 + batch_index), rng.randrange(9))
            for _ in range(12)
        ]
        for key, month, amount in changes:
            months[key], amounts[key] = max(months[key], month), amounts[key] + amount
        with store.draft() as txn:
            upsert(
                txn, FACT, spark.createDataFrame(changes, FACT.ddl), _aggregate_by_id
            )
        assert_rows(
            read_current(txn, FACT),
            [(key, months[key], amounts[key]) for key in months],
        )
        pending_counts.append(len(txn.slices(get_changes_table(FACT))))
    assert pending_counts == [0, 1, 2, 0, 1]
