"""Handle late-arriving dimensions for the sales fact.

Each reference to a missing dimension member gets a placeholder (inferred member): a row with a surrogate key but no
descriptive attributes. When the master data arrives, each member reuses its placeholder's key, so the fact table
does not need to be rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import folded
from starloom.operators.frames import union_all, union_labelled, write_with_count
from starloom.operators.keys import with_sequence
from starloom.operators.lookups import lookup
from starloom.runtime.concurrency import map_concurrently, run_concurrently
from starloom.runtime.scratch import materialize
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.sources.systems import ORDERS, Source, SourceSystem
from starloom.sources.table import Table
from starloom.sources.views import get_min_id_by_code, get_current_orders, lookup_code
from starloom.warehouse import dimensions, facts
from starloom.warehouse.calendar import (
    append_missing_dates,
    write_and_collect_date_keys,
)
from starloom.warehouse.integrity import validate_foreign_keys
from starloom.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    FACT_SALES,
)
from starloom.warehouse.writer import WAREHOUSE, Load, loading

# Member states: referenced only by sales, backfilled from late master data, or loaded from master data first.
PLACEHOLDER = "placeholder"
COMPLETED = "completed"
ADDED = "added"

_NAME_COLUMNS = {
    DIM_CUSTOMER: "company_name",
    DIM_EMPLOYEE: "last_name",
    DIM_PRODUCT: "product_name",
}


def _add_placeholders(
    load: Load, dimension: Table, references: DataFrame, column: str
) -> None:
    """Insert a placeholder for each reference missing from the dimension's ``column`` (a source id or code)."""
    is_id = column == "source_id"
    natural_key = (F.col(column) if is_id else folded(column)).alias(column)
    existing_keys = load.stored(dimension, ORDERS).select(natural_key).distinct()
    missing_keys = (
        references.toDF(column)
        .select(natural_key)
        .dropna()
        .distinct()
        .join(existing_keys, column, "left_anti")
    )
    placeholders = missing_keys.withColumn(
        "place", F.col(column) if is_id else F.xxhash64(column)
    )
    placeholders, row_count = write_with_count(
        placeholders, partial(materialize, purpose="references")
    )
    if row_count or dimension.name not in load.draft.table_names():
        keyed_placeholders = with_sequence(
            placeholders,
            dimension.key,
            ["place", column],
            load.next_key(dimension, ORDERS),
            row_count,
        )
        load.add(
            dimension,
            ORDERS,
            keyed_placeholders.withColumn("member_state", F.lit(PLACEHOLDER)),
        )


def _orders_and_products(orders: Source) -> tuple[DataFrame, DataFrame]:
    """Return the current orders that have lines, and the ``product_id`` of each of those lines.

    Only distinct order ids are joined to the headers. The lines are then anti-joined against the ids with no header,
    which avoids shuffling the lines as long as there are few such ids.
    """
    lines = orders["order_detail"].where("order_id IS NOT NULL")
    headers = get_current_orders(orders["order_header"]).withColumn(
        "has_header", F.lit(True)
    )
    referenced_orders = materialize(
        lines.select("order_id").distinct().join(headers, "order_id", "left"),
        "references",
    )
    orphan_order_ids = materialize(
        referenced_orders.where("has_header IS NULL").select("order_id"), "references"
    )
    product_ids = lookup(
        lines, orphan_order_ids, "order_id", "left_anti", origin=lines
    ).select("product_id")
    return referenced_orders.where("has_header").drop("has_header"), product_ids


def _distinct_references(
    current_orders: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Return one row per distinct ``customer_code``, ``employee_id`` or ``product_id``, scanning each input once."""
    header_references = current_orders.groupingSets(
        [["customer_code"], ["employee_id"]], "customer_code", "employee_id"
    ).count()
    return materialize(
        union_all([header_references.drop("count"), product_ids.distinct()]),
        "references",
    )


def load_sales_first(store: TableStore, orders: Source) -> Snapshot:
    """Overwrite the sales fact from order headers and lines alone. Only null references produce null foreign keys."""
    current_orders, product_ids = _orders_and_products(orders)
    references = _distinct_references(current_orders, product_ids)
    with loading(store) as load:
        run_concurrently(
            store.spark,
            lambda: _add_placeholders(
                load,
                DIM_CUSTOMER,
                references.select("customer_code"),
                "source_customer_id",
            ),
            lambda: _add_placeholders(
                load, DIM_EMPLOYEE, references.select("employee_id"), "source_id"
            ),
            lambda: _add_placeholders(
                load, DIM_PRODUCT, references.select("product_id"), "source_id"
            ),
        )
        dimension_dfs = (
            load.stored(dimension, ORDERS)
            for dimension in (DIM_CUSTOMER, DIM_EMPLOYEE, DIM_PRODUCT)
        )
        sales = facts.build_sales_fact(orders, *dimension_dfs, placed=current_orders)
        date_keys = write_and_collect_date_keys(
            sales, lambda rows: load.replace(FACT_SALES, ORDERS, rows), "order_date_key"
        )
        run_concurrently(
            store.spark,
            lambda: append_missing_dates(load.draft, {ORDERS: date_keys}),
            lambda: validate_foreign_keys(
                load.draft, load.stored(FACT_SALES, ORDERS), *_NAME_COLUMNS
            ),
        )
    return load.draft


class _PlaceholderResolvingLoad(Load):
    """A load that upserts members over their placeholders and retains every member the sales fact may reference."""

    def __init__(self, transaction: Transaction, customers: DataFrame):
        super().__init__(transaction)
        self._customers = customers

    def _stored_keys(self, dimension: Table, system: SourceSystem) -> DataFrame:
        keys = super()._stored_keys(dimension, system).dropna()
        if dimension != DIM_CUSTOMER:
            return keys
        # Among new customers matching a placeholder's code, the one with the lowest id reuses its surrogate key.
        new_customers = self._customers.join(
            keys.selectExpr("source_id AS id"), "id", "left_anti"
        )
        placeholders = (
            self.stored(dimension, system).where("source_id IS NULL").drop("source_id")
        )
        matched_placeholders = lookup_code(
            placeholders,
            "source_customer_id",
            get_min_id_by_code(new_customers, "source_id"),
            "inner",
        )
        return materialize(
            keys.unionByName(matched_placeholders.select(keys.columns)), "customer-keys"
        )

    def replace(self, table: Table, system: SourceSystem, rows: DataFrame) -> DataFrame:
        if table not in _NAME_COLUMNS:
            return super().replace(table, system, rows)
        existing_df = self.stored(table, system)
        incoming_df = materialize(rows, "members")
        new_state = F.when(
            F.col("member_state").isin(PLACEHOLDER, COMPLETED), COMPLETED
        ).otherwise(ADDED)
        upserts_df = incoming_df.join(
            existing_df.select(table.key, "member_state"), table.key, "left"
        )
        retained_df = existing_df.join(incoming_df, table.key, "left_anti")
        return super().replace(
            table,
            system,
            union_all([upserts_df.withColumn("member_state", new_state), retained_df]),
        )


def load_master_data(store: TableStore, orders: Source) -> Snapshot:
    """Load the order system's dimensions, reusing the keys referenced by the sales fact. The fact is not rewritten."""
    with store.draft() as transaction:
        transaction.reserve_for(WAREHOUSE)
        load = _PlaceholderResolvingLoad(transaction, orders["customer"])
        loaders = (
            dimensions.load_companies,
            dimensions.load_sales_employees,
            dimensions.load_catalogue,
        )
        map_concurrently(store.spark, lambda loader: loader(load, orders), loaders)
        validate_foreign_keys(transaction, transaction.read(FACT_SALES), *_NAME_COLUMNS)
    return transaction


def member_states(warehouse: Snapshot) -> DataFrame:
    """Return the state and sales line count of each product, employee and customer in the order system."""

    def read_members(dimension: Table, name_column: str) -> DataFrame:
        code = (
            folded("source_customer_id")
            if dimension == DIM_CUSTOMER
            else F.lit(None).cast("string")
        )
        members = warehouse.read(dimension).where(
            F.col("source_system") == ORDERS.label
        )
        selected_df = members.select(
            dimension.key, "source_id", code, "member_state", name_column
        )
        return selected_df.toDF("member_key", "source_id", "code", "state", "name")

    dimensions_by_role = {
        dimension.name.removeprefix("dim_"): dimension for dimension in _NAME_COLUMNS
    }
    exploded_keys = F.posexplode(
        F.array(*(dimension.key for dimension in dimensions_by_role.values()))
    ).alias("role", "member_key")
    key_counts = (
        warehouse.read(FACT_SALES)
        .select(exploded_keys)
        .groupBy("role", "member_key")
        .count()
    )
    line_counts = key_counts.withColumn(
        "dimension", F.get(F.lit(list(dimensions_by_role)), "role")
    ).drop("role")
    return (
        union_labelled(
            "dimension",
            {
                role: read_members(table, _NAME_COLUMNS[table])
                for role, table in dimensions_by_role.items()
            },
        )
        .join(
            line_counts.withColumnRenamed("count", "line_count"),
            ["dimension", "member_key"],
            "left",
        )
        .fillna({"line_count": 0})
    )
