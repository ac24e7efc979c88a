"""Maintain the current orders table by upserting successive order header versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName
from starloom.incremental.deliveries import (
    find_changed_days,
    filter_by_load_days,
    record_ingested_days,
)
from starloom.operators.merge import read_current, upsert
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.sources.table import Table
from starloom.sources.views import latest_header_aggregates

CURRENT_ORDERS = Table(
    "current_orders",
    """order_id bigint NOT NULL, doc_id bigint NOT NULL, customer_code string, employee_id bigint,
    order_date timestamp_ntz, first_loaded_at timestamp_ntz NOT NULL""",
    slice_by="year(first_loaded_at) * 100 + month(first_loaded_at)",
)


def _to_order_versions(headers: DataFrame) -> DataFrame:
    return headers.withColumnRenamed("loaded_at", "first_loaded_at")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("order_id").agg(
        F.max("doc_id").alias("doc_id"),
        *latest_header_aggregates(),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )


def upsert_headers(txn: Transaction, headers: DataFrame) -> None:
    """Upsert headers, keeping each order's highest ``doc_id`` regardless of arrival order or duplicates."""
    upsert(txn, CURRENT_ORDERS, _to_order_versions(headers), _get_latest_versions)


def read_current_orders(snapshot: Snapshot) -> DataFrame:
    """Return the current version of each order."""
    return read_current(snapshot, CURRENT_ORDERS)


def compute_order_deltas(
    snapshot: Snapshot, headers: DataFrame, *group_columns: ColumnOrName
) -> DataFrame:
    """Compute how upserting the headers would move orders between the groups defined by ``group_columns``.

    Each affected order gets a row with ``sign`` -1 for its old group, if any, and one with 1 for its new group.
    """
    incoming = _get_latest_versions(_to_order_versions(headers))
    existing = read_current(snapshot, CURRENT_ORDERS, incoming)
    new = incoming.select("order_id", "doc_id", F.struct(*group_columns)).toDF(
        "order_id", "new_doc", "entered"
    )
    old = existing.select("order_id", "doc_id", F.struct(*group_columns)).toDF(
        "order_id", "old_doc", "vacated"
    )
    return (
        new.join(old, "order_id", "left")
        .where("old_doc IS NULL OR (new_doc > old_doc AND entered <> vacated)")
        .selectExpr("order_id", "stack(2, entered, 1, vacated, -1) AS (place, sign)")
        .where("place IS NOT NULL")
        .select("order_id", "place.*", "sign")
    )


def load_orders_incrementally(store: TableStore, headers: DataFrame) -> list[int]:
    """Upsert new headers from an extract, committing once per ``loaded_at`` year. Return the years processed.

    An interrupted run resumes after its last commit, and rerunning on an unchanged extract is a no-op.
    """
    store.reserve_for("current orders")
    changed_days = find_changed_days(store.snapshot(), CURRENT_ORDERS.name, headers)
    years = sorted({day.year for day in changed_days})
    for year in years:
        days = {day: digest for day, digest in changed_days.items() if day.year == year}
        with store.draft() as txn:
            upsert_headers(txn, filter_by_load_days(headers, days))
            record_ingested_days(txn, CURRENT_ORDERS.name, days)
    return years


def update_current_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert new headers into the target's current orders table and return all current orders."""
    store = TableStore(spark, target)
    load_orders_incrementally(store, Extracts(spark, folder).orders["order_header"])
    return read_current_orders(store.snapshot())
