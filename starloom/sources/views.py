"""Cleaned views over the raw source data, such as deduplicated payments and the latest version of each order.

Deduplication always uses aggregation rather than window functions, so duplicates of a hot key are partially
aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, sum_columns
from starloom.functions.dates import date_key, year_and_month
from starloom.functions.text import folded
from starloom.operators.lookups import filter_matched, lookup, null_if_unmatched
from starloom.sources.systems import Source

LINE_MEASURES = ["unit_price", "quantity", "discount"]


def deduplicate_payments(payments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per payment with ``payment_id`` and ``columns``. Retried deliveries are exact duplicates."""
    return payments.select("payment_id", *columns).distinct()


def sum_payments_by_rental(payments: DataFrame) -> DataFrame:
    """Sum ``amount`` for each ``rental_id`` that has payments. The total is null if every amount is null."""
    rental_payments = deduplicate_payments(
        payments.where("rental_id IS NOT NULL"), "rental_id", "amount"
    )
    return rental_payments.groupBy("rental_id").agg(*sum_columns("amount"))


def get_locations(source: Source, how: str = "left") -> DataFrame:
    """Return ``city`` and ``country`` names by ``city_id``. ``how="inner"`` requires a matching country."""
    countries = source["country"].selectExpr("id AS country_id", "name AS country")
    return (
        source["city"]
        .selectExpr("id AS city_id", "name AS city", "country_id")
        .join(countries, "country_id", how)
    )


def denormalize_addresses(source: Source, how: str = "left") -> DataFrame:
    """Join addresses, keyed by ``address_id``, to :func:`get_locations`. ``how="inner"`` requires a match."""
    return lookup(
        source["address"].withColumnRenamed("id", "address_id"),
        get_locations(source, how),
        "city_id",
        how,
    )


def latest_header_aggregates() -> list[Column]:
    """Return aggregates that take order attributes, including nulls, from the header with the highest ``doc_id``."""
    return [
        F.max_by(column, "doc_id").alias(column)
        for column in ("customer_code", "employee_id", "order_date")
    ]


def get_current_orders(headers: DataFrame) -> DataFrame:
    """Return one row per order with the attributes of its latest version."""
    return headers.groupBy("order_id").agg(*latest_header_aggregates())


def get_dated_orders(headers: DataFrame) -> DataFrame:
    """Return current orders that have a date, with ``employee_id``, ``order_date``, ``year`` and ``month``."""
    dated_orders = get_current_orders(headers).where("order_date IS NOT NULL")
    return dated_orders.select(
        "order_id", "employee_id", "order_date", *year_and_month("order_date")
    )


def get_dated_lines(source: Source) -> DataFrame:
    """Join order lines to :func:`get_dated_orders`, keeping only lines whose latest header has a date."""
    order_lines = source["order_detail"]
    return lookup(
        order_lines,
        get_dated_orders(source["order_header"]),
        "order_id",
        "inner",
        origin=order_lines,
    )


def aggregate_dated_orders(source: Source, *aggregates: Column) -> DataFrame:
    """Aggregate order lines by order and inner join the totals to :func:`get_dated_orders`.

    Use this for metrics that need no product data: lines are partially aggregated before any shuffle, and the
    totals are co-partitioned with the current orders they are joined to.
    """
    totals = source["order_detail"].groupBy("order_id").agg(*aggregates)
    return totals.join(get_dated_orders(source["order_header"]), "order_id")


def _select_products(source: Source) -> DataFrame:
    return source["product"].selectExpr(
        "id AS product_id", "name AS product_name", "category_id", "supplier_id"
    )


def get_product_catalog(source: Source) -> DataFrame:
    """Return products keyed by ``product_id``, with ``category_id`` set to null if the category does not exist."""
    return null_if_unmatched(
        _select_products(source), "category_id", source["product_category"]
    )


def get_categorized_products(source: Source) -> DataFrame:
    """Return products with a matching category, keyed by ``product_id``."""
    return filter_matched(
        _select_products(source), "category_id", source["product_category"]
    )


def get_min_id_by_code(df: DataFrame, output_column: str) -> DataFrame:
    """Return the minimum ``id`` for each normalized ``code``, aliased as ``output_column``."""
    return df.groupBy(folded("code").alias("code")).agg(
        F.min("id").alias(output_column)
    )


def lookup_code(
    rows: DataFrame, code: str, ids_by_code: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up each row's ID by code in a :func:`get_min_id_by_code` result, ignoring case and trailing spaces."""
    return lookup(rows.withColumn("code", folded(code)), ids_by_code, "code", how).drop(
        "code"
    )


def with_departments(source: Source, collection: str) -> DataFrame:
    """Return a collection's periods. Inner join assignments and manager terms to departments for ``department_id``."""
    periods = source[collection]
    if "dept_no" not in periods.columns:
        return periods
    return lookup_code(
        periods,
        "dept_no",
        get_min_id_by_code(source["department"], "department_id"),
        "inner",
    )


def get_known_employee_periods(source: Source, collection: str) -> DataFrame:
    """Return the periods from :func:`with_departments` that have a matching employee."""
    periods = with_departments(source, collection)
    return filter_matched(
        periods, "emp_no", source["employee"], "emp_no", origin=source[collection]
    )


def get_dated_salaries(source: Source) -> DataFrame:
    """Return ``date_key`` and ``amount`` for salaries with a start date and a matching employee."""
    salaries = get_known_employee_periods(source, "salary").where(
        "from_date IS NOT NULL"
    )
    return salaries.select(date_key("from_date").alias("date_key"), "amount")


def get_all_employee_periods(periods: DataFrame, source: Source) -> DataFrame:
    """Return :func:`get_known_employee_periods` for all four collections in one scan of the shared ``periods`` file."""
    departments = get_min_id_by_code(source["department"], "department_id")
    valid_periods = lookup_code(periods, "dept_no", departments).where(
        "collection IN ('salary', 'title') OR collection IN ('dept_emp', 'dept_manager') AND department_id IS NOT NULL"
    )
    return filter_matched(
        valid_periods, "emp_no", source["employee"], "emp_no", origin=periods
    )
