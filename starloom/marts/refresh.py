"""Full refresh of the sales and finance marts from the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_and_month_from_key
from starloom.functions.money import Discount
from starloom.marts.finance import build_finance_mart
from starloom.marts.sales import aggregate_monthly_sales, build_sales_mart
from starloom.marts.tables import (
    GROSS_SALES_MONTHLY,
    SURROGATE_KEYS,
    get_finance_table,
    get_sales_table,
)
from starloom.operators.frames import union_labelled, write_with_count
from starloom.runtime.scratch import spooled
from starloom.sources.extracts import Extracts
from starloom.sources.store import Snapshot, TableStore
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL
from starloom.sources.table import Table
from starloom.sources.views import LINE_MEASURES
from starloom.warehouse import tables
from starloom.warehouse.calendar import append_missing_dates, get_rental_date_keys
from starloom.warehouse.loads import load_extracts
from starloom.warehouse.writer import loading, with_attributes

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10

# Called after each mart is built, before either is published. If it raises, neither mart is published.
ProgressCallback = Callable[[Table], None]


class RefreshResult(NamedTuple):
    """A refreshed mart table and the number of rows removed from and loaded into it."""

    table: Table
    rows_removed: int
    rows_loaded: int


def _aggregate_warehouse_sales(warehouse: Snapshot, discount: Discount) -> DataFrame:
    lines = warehouse.read(tables.FACT_SALES).where("order_date_key IS NOT NULL")
    return aggregate_monthly_sales(
        lines.select(
            "product_key", *year_and_month_from_key("order_date_key"), *LINE_MEASURES
        ),
        discount,
    )


def _build_sales_rows(
    warehouse: Snapshot, sums: DataFrame, discount: Discount
) -> DataFrame:
    products = warehouse.read(tables.DIM_PRODUCT).selectExpr(
        "product_key", "source_id AS product_id", "category_key"
    )
    mart = build_sales_mart(sums, products, discount)
    return with_attributes(
        mart, warehouse.read(tables.DIM_CATEGORY), category_id="source_id"
    )


def _build_finance_rows(
    warehouse: Snapshot, sums: DataFrame, discount: Discount
) -> DataFrame:
    sales = sums.selectExpr("year * 10000 + month * 100 + 1 AS date_key", "revenue")
    salaries = warehouse.read(tables.FACT_SALARY).selectExpr(
        "valid_from_key AS date_key", "amount"
    )
    calendars = (
        [warehouse.read(tables.DIM_DATE).select("date_key")]
        if discount is Discount.IGNORED
        else []
    )
    return build_finance_mart(sales, salaries, *calendars)


def get_discount_mode(warehouse: Snapshot, mart: Table) -> Discount:
    """Return the discount mode used by the mart's most recent refresh."""
    return Discount(warehouse.marks[f"discount/{mart.name}"])


def refresh_marts(
    store: TableStore, discount: Discount, on_progress: ProgressCallback | None = None
) -> list[RefreshResult]:
    """Rebuild the sales and finance marts from a single scan of the sales fact table, and publish them atomically."""
    builders = {
        get_sales_table(discount): _build_sales_rows,
        get_finance_table(discount): _build_finance_rows,
    }
    results = []
    with store.draft() as draft:
        draft.require(tables.FACT_SALES)
        with spooled(
            store.spark, _aggregate_warehouse_sales(draft, discount), "monthly-sums"
        ) as sums:
            for table, build in builders.items():
                _, rows_loaded = write_with_count(
                    build(draft, sums, discount), partial(draft.replace, table)
                )
                results.append(
                    RefreshResult(
                        table, draft.marks.get(f"rows/{table.name}", 0), rows_loaded
                    )
                )
                draft.marks |= {
                    f"rows/{table.name}": rows_loaded,
                    f"discount/{table.name}": discount.value,
                }
                if on_progress:
                    on_progress(table)
    for table, rows_removed, rows_loaded in results:
        log.info(
            "%s: %d rows removed, %d loaded", table.name, rows_removed, rows_loaded
        )
    return results


def preview_marts(
    store: TableStore, results: list[RefreshResult], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` of each mart by month and product, with row numbers and the mart's row count."""
    sort_cols = ["year", "month", "product_id"]
    previews = {}
    for mart, (table, _, row_count) in zip(("sales", "finance"), results):
        head = (
            store.read(table)
            .orderBy(*(column for column in sort_cols if column in table.columns))
            .limit(num_rows)
        )
        previews[mart] = head.withColumn("mart_rows", F.lit(row_count).cast("bigint"))
    position = (
        F.row_number()
        .over(Window.partitionBy("mart").orderBy(*sort_cols))
        .alias("position")
    )
    return union_labelled("mart", previews).select(
        "mart", position, "mart_rows", *sort_cols, "total_revenue", "total_payroll"
    )


def mart_refresh_with_preview(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load orders and payroll, refresh both marts with discounts as fractions, and preview them."""
    store = TableStore(spark, target)
    load_extracts(Extracts(spark, folder), store, ORDERS, PAYROLL)
    return preview_marts(store, refresh_marts(store, Discount.FRACTION))


def gross_mart_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load orders and payroll, refresh both gross marts (discounts ignored), and return the sales mart.

    Only dates are loaded from the rental source, so that the finance mart covers the whole calendar.
    """
    extracts = Extracts(spark, folder)
    store = TableStore(spark, target)
    with loading(store) as load:
        append_missing_dates(
            load.draft, {RENTAL: get_rental_date_keys(extracts.rental)}
        )
    load_extracts(extracts, store, ORDERS, PAYROLL)
    refresh_marts(store, Discount.IGNORED)
    return store.read(GROSS_SALES_MONTHLY).drop(*SURROGATE_KEYS)
