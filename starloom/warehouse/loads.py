"""Full loads of source systems into the warehouse.

A load overwrites its systems' rows, adds the dates they reference to the date dimension, and commits atomically.
Loads are idempotent, and a failed load leaves the warehouse unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import (
    create_literal_df,
    count_rows_by_label,
    union_all,
    union_labelled,
)
from starloom.operators.skew import HotKeyProfile
from starloom.runtime.concurrency import map_concurrently, run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.store import Snapshot, TableStore
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL, Source, SourceSystem
from starloom.sources.table import Table
from starloom.sources.views import LINE_MEASURES
from starloom.warehouse import dimensions, facts, tables
from starloom.warehouse.calendar import (
    append_missing_dates,
    write_and_collect_date_keys,
    unpivot_date_keys,
)
from starloom.warehouse.writer import WAREHOUSE, Load, loading, with_attributes

log = logging.getLogger(__name__)

# Number of rows written to each table by the latest load.
LOAD_REPORT = Table(
    "load_report",
    "load_no int, table_name string, source_system string, rows_loaded bigint",
)


def _load_rental(load: Load, shop: Source) -> DataFrame:
    addresses, films = run_concurrently(
        load.spark,
        lambda: dimensions.load_addresses(load, shop),
        lambda: dimensions.load_films(load, shop),
    )
    customers, staff = run_concurrently(
        load.spark,
        lambda: dimensions.load_shop_customers(load, shop, addresses),
        lambda: dimensions.load_staff(load, shop, addresses),
    )
    fact_df = facts.build_rental_fact(
        shop, customers, staff, load.draft.read(tables.DIM_STORE_DEPT), films
    )
    return write_and_collect_date_keys(
        fact_df,
        partial(load.replace, tables.FACT_RENTAL, RENTAL),
        "rental_date_key",
        "return_date_key",
    )


def _load_orders(load: Load, orders: Source) -> DataFrame:
    loaders = (
        dimensions.load_companies,
        dimensions.load_sales_employees,
        dimensions.load_catalogue,
    )
    customers, employees, products = map_concurrently(
        load.spark, lambda loader: loader(load, orders), loaders
    )
    fact_df = facts.build_sales_fact(orders, customers, employees, products)
    return write_and_collect_date_keys(
        fact_df, partial(load.replace, tables.FACT_SALES, ORDERS), "order_date_key"
    )


def _load_payroll(load: Load, payroll: Source) -> DataFrame:
    loaders = (dimensions.load_payroll_employees, dimensions.load_departments)
    employees, departments = map_concurrently(
        load.spark, lambda loader: loader(load, payroll), loaders
    )
    date_key_columns = "valid_from_key", "valid_to_key"

    def load_period_fact(collection: str) -> DataFrame:
        fact_df = facts.build_period_fact(payroll[collection], employees, departments)
        return write_and_collect_date_keys(
            fact_df,
            partial(load.replace, tables.PERIOD_FACTS[collection], PAYROLL),
            *date_key_columns,
        )

    return union_all(
        [
            unpivot_date_keys(employees, *date_key_columns),
            *map_concurrently(load.spark, load_period_fact, tables.PERIOD_FACTS),
        ]
    )


# Each loader writes one system's dimensions and facts, and returns the date keys they reference.
_LOADERS = {RENTAL: _load_rental, ORDERS: _load_orders, PAYROLL: _load_payroll}


def _write_load_report(load: Load) -> None:
    records = [
        {
            "load_no": load.number,
            "table_name": table.name,
            "source_system": system.label,
            "rows_loaded": row_count,
        }
        for (table, system), row_count in load.rows_loaded.items()
    ]
    load.draft.replace(
        LOAD_REPORT, create_literal_df(load.spark, records, LOAD_REPORT.ddl)
    )
    for record in records:
        log.info(
            "%(table_name)s: %(rows_loaded)d rows of %(source_system)s loaded", record
        )


def load_warehouse(
    store: TableStore, sources: Mapping[SourceSystem, Source], purpose: str = WAREHOUSE
) -> Snapshot:
    """Load the given systems concurrently and return the committed snapshot, including its ``load_report``."""
    with loading(store, purpose) as load:
        date_keys = map_concurrently(
            store.spark, lambda system: _LOADERS[system](load, sources[system]), sources
        )
        run_concurrently(
            store.spark,
            lambda: append_missing_dates(load.draft, dict(zip(sources, date_keys))),
            lambda: _write_load_report(load),
        )
    return load.draft


def load_extracts(
    extracts: Extracts, store: TableStore, *systems: SourceSystem
) -> Snapshot:
    """Load the given systems directly from their extracts."""
    return load_warehouse(
        store, {system: extracts.source(system) for system in systems}
    )


def warehouse_row_counts(
    warehouse: Snapshot,
    systems: Iterable[SourceSystem] = tuple(tables.TABLES_BY_SYSTEM),
    counted: Iterable[Row] = (),
) -> DataFrame:
    """Return ``table_name``, ``source_system`` and ``row_count`` for every table loaded by the given systems.

    Pass the latest ``load_report`` rows as ``counted`` to reuse their counts. All other tables are scanned.
    """
    dfs_by_label = {
        f"{table.name} {system.label}": warehouse.read(table).where(
            F.col("source_system") == system.label
        )
        for system in systems
        for table in tables.TABLES_BY_SYSTEM[system]
    }
    known_counts = {
        f"{row.table_name} {row.source_system}": row.rows_loaded for row in counted
    }
    count_dfs = []
    if records := [
        {"share": label, "row_count": known_counts[label]}
        for label in dfs_by_label
        if label in known_counts
    ]:
        count_dfs.append(
            create_literal_df(
                warehouse.spark, records, "share string, row_count bigint"
            )
        )
    if uncounted_dfs := {
        label: df for label, df in dfs_by_label.items() if label not in known_counts
    }:
        count_dfs.append(count_rows_by_label("share", uncounted_dfs))
    return union_all(count_dfs).selectExpr(
        "split_part(share, ' ', 1) AS table_name",
        "split_part(share, ' ', 2) AS source_system",
        "row_count",
    )


def rental_warehouse_load(
    spark: SparkSession, input_dir: str, target: str | None = None
) -> DataFrame:
    """Load the rental source and return the stored fact with surrogate keys resolved to source ids.

    Writes addresses, stores, staff, films, customers and the rental fact. No rentals are dropped: unmatched
    dimension lookups leave the foreign key null.
    """
    warehouse = load_extracts(
        Extracts(spark, input_dir), TableStore(spark, target), RENTAL
    )
    df = warehouse.read(tables.FACT_RENTAL)
    df = with_attributes(
        df, warehouse.read(tables.DIM_CUSTOMER), customer_ref="source_customer_id"
    )
    df = with_attributes(
        df, warehouse.read(tables.DIM_EMPLOYEE), employee_ref="source_employee_id"
    )
    df = with_attributes(
        df, warehouse.read(tables.DIM_STORE_DEPT), store_ref="source_org_id"
    )
    df = with_attributes(
        df, warehouse.read(tables.DIM_PRODUCT), product_ref="source_product_id"
    )
    source_id_columns = ["customer_ref", "employee_ref", "store_ref", "product_ref"]
    return df.select(
        "rental_id",
        "rental_date_key",
        "return_date_key",
        *source_id_columns,
        "inventory_id",
        "amount",
    )


def order_warehouse_load(
    spark: SparkSession, input_dir: str, target: str | None = None
) -> DataFrame:
    """Load the order source and return the stored fact with surrogate keys resolved to source ids.

    Writes categories, suppliers, products, employees, customers and the sales fact. Only order lines without a
    header are dropped.
    """
    warehouse = load_extracts(
        Extracts(spark, input_dir), TableStore(spark, target), ORDERS
    )
    sales_profile = HotKeyProfile(
        warehouse.read(tables.FACT_SALES), "customer_key", "employee_key", "product_key"
    )
    df = with_attributes(
        sales_profile.rows,
        warehouse.read(tables.DIM_CUSTOMER),
        origin=sales_profile,
        customer_id="source_id",
    )
    df = with_attributes(
        df,
        warehouse.read(tables.DIM_EMPLOYEE),
        origin=sales_profile,
        employee_id="source_id",
    )
    df = with_attributes(
        df,
        warehouse.read(tables.DIM_PRODUCT),
        origin=sales_profile,
        product_id="source_id",
    )
    return df.select(
        "order_id",
        "order_date_key",
        "customer_id",
        "employee_id",
        "product_id",
        *LINE_MEASURES,
    )


def payroll_warehouse_load(
    spark: SparkSession, input_dir: str, target: str | None = None
) -> DataFrame:
    """Load the payroll source and return its four stored facts with surrogate keys resolved to source ids.

    Writes departments, employees and their periods. Periods with an unknown employee or department are dropped;
    open-ended, inverted and duplicate periods are kept for the data quality rules to detect.
    """
    warehouse = load_extracts(
        Extracts(spark, input_dir), TableStore(spark, target), PAYROLL
    )
    df = union_labelled(
        "fact",
        {name: warehouse.read(table) for name, table in tables.PERIOD_FACTS.items()},
    )
    df = with_attributes(
        df, warehouse.read(tables.DIM_EMPLOYEE), origin=df, emp_no="source_id"
    )
    df = with_attributes(
        df, warehouse.read(tables.DIM_DEPARTMENT), department_id="source_id"
    )
    return df.select(
        "fact",
        "emp_no",
        "department_id",
        "valid_from_key",
        "valid_to_key",
        "amount",
        "title",
    )
