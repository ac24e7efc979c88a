"""The sales mart: revenue, units, average price and discounts per product and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.dates import month_name
from starloom.functions.money import (
    Discount,
    round_to_cents_or_null,
    line_discount,
    line_revenue,
)
from starloom.marts.tables import STANDALONE_MARTS, SURROGATE_KEYS, get_sales_table
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.views import get_product_catalog, get_dated_lines


def line_measure_terms(discount: Discount) -> dict[str, Column]:
    """Return the additive, unrounded per-line expressions from which the mart's measures are derived."""
    return {
        "revenue": line_revenue(discount),
        "units": F.col("quantity").cast("bigint"),
        "prices": F.col("unit_price"),
        "priced_lines": F.isnotnull("unit_price").cast("int"),
        "discounts": line_discount(discount),
    }


def sales_measures(discount: Discount) -> list[Column]:
    """Derive the mart's measures from summed :func:`line_measure_terms`. Nulls become 0, except in the gross mart."""
    # Reduce the sum's precision so the quotient keeps enough scale to avoid double rounding.
    mean_price = F.try_divide(F.col("prices").cast("decimal(22,2)"), "priced_lines")
    measures = {
        "total_revenue": round_to_cents_or_null("revenue"),
        "total_units_sold": F.col("units"),
        "avg_price": round_to_cents_or_null(mean_price),
        "total_discount_amount": round_to_cents_or_null("discounts"),
    }
    if discount is not Discount.IGNORED:
        measures = {name: F.zeroifnull(measure) for name, measure in measures.items()}
    return alias_columns(**measures)


def aggregate_monthly_sales(lines: DataFrame, discount: Discount) -> DataFrame:
    """Sum :func:`line_measure_terms` by ``year``, ``month`` and ``product_key``, including null keys."""
    sum_exprs = (
        F.sum(term).alias(name) for name, term in line_measure_terms(discount).items()
    )
    return lines.groupBy("year", "month", "product_key").agg(*sum_exprs)


def build_sales_mart(
    monthly_sales: DataFrame, products: DataFrame, discount: Discount
) -> DataFrame:
    """Build the sales mart by inner-joining the output of :func:`aggregate_monthly_sales` to ``products``.

    Aggregating before the join avoids skew, since even a best seller has only one row per month. The surrogate
    key is the product key followed by YYYYMM, so it is stable across refreshes.
    """
    surrogate_key = F.col("product_key").cast("decimal(19,0)") * 10**6 + (
        F.col("year") * 100 + F.col("month")
    )
    return (
        monthly_sales.select("year", "month", "product_key", *sales_measures(discount))
        .join(products, "product_key")
        .withColumns(
            {"sales_monthly_key": surrogate_key, "month_name": month_name("month")}
        )
    )


def sales_mart_from_extracts(
    spark: SparkSession, folder: str, target: str | None, discount: Discount
) -> DataFrame:
    """Overwrite the sales mart from extracts, bypassing the warehouse and using source ids as keys.

    Each line is assigned to the month of its order's current version. Lines without a header, a date or a known
    product are excluded; ``source_to_mart_reconciliation`` reports them.
    """
    orders = Extracts(spark, folder).orders
    sums = aggregate_monthly_sales(
        get_dated_lines(orders).withColumnRenamed("product_id", "product_key"), discount
    )
    products = get_product_catalog(orders).selectExpr(
        "*", "product_id AS product_key", "category_id AS category_key"
    )
    with TableStore(spark, target).draft() as draft:
        draft.reserve_for(STANDALONE_MARTS)
        return draft.replace(
            get_sales_table(discount), build_sales_mart(sums, products, discount)
        ).drop(*SURROGATE_KEYS)


def sales_mart_fraction_discount(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite and return the sales mart, treating each discount as a fraction of the line total."""
    return sales_mart_from_extracts(spark, folder, target, Discount.FRACTION)


def sales_mart_amount_discount(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite and return the sales mart, treating each discount as a fixed amount off the line total."""
    return sales_mart_from_extracts(spark, folder, target, Discount.AMOUNT)
