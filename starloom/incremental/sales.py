"""Incremental sales mart that handles late-arriving lines and order corrections without a rebuild.

The mart stores exact additive totals alongside its measures, so order lines can be added or retracted. The result
always matches a full rebuild, provided the product catalogue does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import any_of, sum_columns
from starloom.functions.dates import year_and_month
from starloom.functions.money import Discount
from starloom.incremental.deliveries import (
    find_changed_days,
    claim_delivery,
    filter_by_load_days,
    record_ingested_days,
)
from starloom.incremental.orders import (
    CURRENT_ORDERS,
    upsert_headers,
    compute_order_deltas,
)
from starloom.marts.sales import line_measure_terms, sales_measures
from starloom.operators.frames import union_all
from starloom.operators.lookups import lookup, filter_by_key_range
from starloom.operators.merge import merge_into, read_current
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import spooled
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.sources.systems import FILE_TABLES
from starloom.sources.table import Table

RUNNING_SALES = Table(
    "running_sales_monthly",
    """product_id bigint NOT NULL, year int NOT NULL, month int NOT NULL, total_revenue decimal(18,2) NOT NULL,
    total_units_sold bigint NOT NULL, avg_price decimal(18,2) NOT NULL, total_discount_amount decimal(18,2) NOT NULL,
    lines bigint, revenue decimal(28,6), units bigint, prices decimal(22,2), priced_lines bigint,
    discounts decimal(28,6)""",
    slice_by="year * 100 + month",
)
DELIVERED_LINES = Table("delivered_lines", FILE_TABLES["order_detail"].ddl)

_PURPOSE = "running sales mart"
_GRAIN = ["product_id", "year", "month"]
_SUMS = ["lines", "revenue", "units", "prices", "priced_lines", "discounts"]


def _aggregate_sales(sums: DataFrame) -> DataFrame:
    totals = sums.groupBy(*_GRAIN).agg(*sum_columns(*_SUMS))
    return totals.where(any_of(F.col(name) != 0 for name in _SUMS)).select(
        "*", *sales_measures(Discount.FRACTION)
    )


def apply_line_deltas(txn: Transaction, lines: DataFrame, products: DataFrame) -> None:
    """Apply signed lines to the mart by ``year`` and ``month``: ``sign`` 1 adds a line and -1 retracts it.

    Unknown products are dropped after aggregating to one row per product and month, so best sellers don't skew the join.
    """
    is_added = F.col("sign") > 0
    measure_exprs = {"lines": F.lit(1), **line_measure_terms(Discount.FRACTION)}
    signed_sums = (
        F.sum(F.when(is_added, expr).otherwise(-expr)).alias(name)
        for name, expr in measure_exprs.items()
    )
    changes = (
        lines.groupBy(*_GRAIN)
        .agg(*signed_sums)
        .join(products.selectExpr("id AS product_id"), "product_id")
    )
    merge_into(txn, RUNNING_SALES, changes, _GRAIN, _aggregate_sales)


def read_sales_mart(snapshot: Snapshot) -> DataFrame:
    """Return the mart's measures without the underlying additive totals."""
    return snapshot.read(RUNNING_SALES).drop(*_SUMS)


def _apply_delivery_deltas(
    txn: Transaction,
    snapshot: Snapshot,
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
) -> None:
    """Apply a batch's signed line deltas to the mart, using the orders and lines in the pre-batch ``snapshot``.

    New lines are first assigned to their order's existing month. If the headers add an order or change its month,
    all its lines, old and new, move to the new month. This also picks up lines that arrived before their header.
    """
    month_columns = year_and_month("order_date")
    existing_orders = read_current(
        snapshot, CURRENT_ORDERS, lines.select("order_id").distinct()
    )
    existing_months = existing_orders.select(
        "order_id", *month_columns, F.lit(1).alias("sign")
    )
    added_lines = lookup(lines, existing_months, "order_id", "inner", origin=lines)
    with spooled(
        txn.spark, compute_order_deltas(snapshot, headers, *month_columns), "moves"
    ) as order_deltas:
        candidate_lines = union_all(
            [
                filter_by_key_range(
                    snapshot.read(DELIVERED_LINES), order_deltas, "order_id"
                ),
                lines,
            ]
        )
        moved_lines = lookup(
            candidate_lines, order_deltas, "order_id", "inner", origin=candidate_lines
        )
        apply_line_deltas(
            txn,
            union_all([added_lines, moved_lines]).where("year IS NOT NULL"),
            products,
        )


def _ingest_delivery(
    txn: Transaction, headers: DataFrame, lines: DataFrame, products: DataFrame
) -> None:
    snapshot = txn.store.snapshot()
    run_concurrently(
        txn.spark,
        lambda: _apply_delivery_deltas(
            txn, snapshot, headers, txn.append(DELIVERED_LINES, lines), products
        ),
        lambda: upsert_headers(txn, headers),
    )


def apply_delivery(
    store: TableStore,
    batch_id: int,
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
) -> bool:
    """Apply a batch to the mart unless its ID was already processed. Return True if the batch was new."""
    with store.draft() as txn:
        txn.reserve_for(_PURPOSE)
        if is_new := claim_delivery(txn, RUNNING_SALES.name, batch_id):
            _ingest_delivery(txn, headers, lines, products)
    return is_new


def load_sales_incrementally(
    store: TableStore, headers: DataFrame, lines: DataFrame, products: DataFrame
) -> bool:
    """Update the mart with new rows from cumulative extracts. Return True if any load date is new or changed.

    Lines have no primary key, so an extract must contain all lines for each ``loaded_at`` date it includes.
    """
    with store.draft() as txn:
        txn.reserve_for(_PURPOSE)
        header_days, line_days = run_concurrently(
            store.spark,
            lambda: find_changed_days(txn, CURRENT_ORDERS.name, headers),
            lambda: find_changed_days(txn, DELIVERED_LINES.name, lines),
        )
        if not header_days and not line_days:
            return False
        new_lines = filter_by_load_days(lines, line_days).select(
            DELIVERED_LINES.columns
        )
        existing_lines = filter_by_load_days(txn.read(DELIVERED_LINES), line_days)
        if not existing_lines.isEmpty():
            new_lines = new_lines.exceptAll(existing_lines)
        run_concurrently(
            store.spark,
            lambda: _ingest_delivery(
                txn, filter_by_load_days(headers, header_days), new_lines, products
            ),
            lambda: record_ingested_days(txn, CURRENT_ORDERS.name, header_days),
            lambda: record_ingested_days(txn, DELIVERED_LINES.name, line_days),
        )
    return True


def compare_monthly_revenue(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare each product's monthly revenue between two snapshots, with the change type in ``change``."""
    old = before.read(RUNNING_SALES).selectExpr(*_GRAIN, "total_revenue AS old_revenue")
    new = after.read(RUNNING_SALES).selectExpr(*_GRAIN, "total_revenue AS new_revenue")
    change_type = (
        F.when(F.isnull("old_revenue"), "inserted")
        .when(F.isnull("new_revenue"), "deleted")
        .when(F.col("old_revenue") != F.col("new_revenue"), "updated")
        .otherwise("unchanged")
    )
    return old.join(new, _GRAIN, "full").withColumn("change", change_type)


def update_sales_mart(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge new order headers and lines into the target's sales mart and return the mart."""
    orders = Extracts(spark, folder).orders
    store = TableStore(spark, target)
    load_sales_incrementally(
        store, orders["order_header"], orders["order_detail"], orders["product"]
    )
    return read_sales_mart(store.snapshot())
