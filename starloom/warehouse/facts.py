"""Build fact tables from a source system's data and its stored dimension rows.

Surrogate keys are looked up at the coarsest available grain, such as the order or inventory item, to minimise the
number of joins on the largest table.

Rentals and sales are sorted by date within each partition. This needs no shuffle and lets readers skip data pages
when filtering on a date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.text import folded
from starloom.operators.lookups import lookup
from starloom.operators.skew import HotKeyProfile
from starloom.sources.systems import Source
from starloom.sources.views import (
    get_current_orders,
    lookup_code,
    sum_payments_by_rental,
)
from starloom.warehouse.writer import with_key


def _get_keys_by_code(dimension: DataFrame, code_column: str) -> DataFrame:
    """Map each normalised code to the surrogate key of the member with the lowest source id (nulls first)."""
    key_column = dimension.columns[0]
    return dimension.groupBy(folded(code_column).alias("code")).agg(
        F.min_by(key_column, F.struct("source_id")).alias(key_column)
    )


def build_rental_fact(
    shop: Source,
    customers: DataFrame,
    staff: DataFrame,
    stores: DataFrame,
    films: DataFrame,
) -> DataFrame:
    """Build one row per rental with its total payments. Film and store keys come from the rented inventory item."""
    inventory = with_key(
        with_key(shop["inventory"], "store_id", stores),
        "film_id",
        films,
        few_per_member=True,
    )
    return (
        shop["rental"]
        .withColumns(
            {
                "rental_date_key": date_key("rental_date"),
                "return_date_key": date_key("return_date"),
            }
        )
        .join(sum_payments_by_rental(shop["payment"]), "rental_id", "left")
        .withColumn("amount", F.zeroifnull("amount"))
        .transform(lookup, inventory, "inventory_id")
        .transform(with_key, "customer_id", customers)
        .transform(with_key, "staff_id", staff)
        .sortWithinPartitions("rental_date_key", "rental_id")
    )


def build_sales_fact(
    orders: Source,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    placed: DataFrame | None = None,
) -> DataFrame:
    """Build one row per order line that has a header. Unmatched dimension lookups leave the foreign key null.

    If the current orders for these lines are already materialized, pass them as ``placed``.
    """
    headers = (
        (get_current_orders(orders["order_header"]) if placed is None else placed)
        .transform(with_key, "employee_id", employees)
        .transform(
            lookup_code,
            "customer_code",
            _get_keys_by_code(customers, "source_customer_id"),
        )
        .select(
            "order_id",
            date_key("order_date").alias("order_date_key"),
            "customer_key",
            "employee_key",
        )
    )
    lines_profile = HotKeyProfile(orders["order_detail"], "order_id", "product_id")
    lines_with_headers = lookup(
        lines_profile.rows, headers, "order_id", "inner", origin=lines_profile
    )
    return with_key(
        lines_with_headers, "product_id", products, origin=lines_profile
    ).sortWithinPartitions("order_date_key", "order_id")


def build_period_fact(
    periods: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build one row per period, dropping unmatched employees and, if ``dept_no`` exists, unmatched departments."""
    df = with_key(
        periods, "emp_no", employees, how="inner", origin=periods, few_per_member=True
    )
    if "dept_no" in periods.columns:
        df = lookup_code(
            df,
            "dept_no",
            _get_keys_by_code(departments, "source_department_id"),
            "inner",
        )
    date_keys = {
        "valid_from_key": date_key("from_date"),
        "valid_to_key": date_key("to_date"),
    }
    return df.withColumns(date_keys).withColumnRenamed("emp_no", "source_emp_no")
