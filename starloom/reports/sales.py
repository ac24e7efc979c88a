"""Sales reports. Revenue is net of discounts (treated as fractions) and dated by each order's current version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import sum_columns, total
from starloom.functions.money import cents, round_to_cents_or_null, line_revenue
from starloom.functions.text import folded
from starloom.operators.lookups import lookup
from starloom.sources.extracts import Extracts
from starloom.sources.systems import Source
from starloom.sources.views import (
    get_product_catalog,
    get_categorized_products,
    get_dated_lines,
    aggregate_dated_orders,
    get_dated_orders,
)

TOP_PRODUCTS = 5

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_DRILLDOWN_LEVELS = ["year", "category_id", "supplier_country"]


def executive_kpis_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue, order count, average order value, year-to-date revenue and year-over-year growth.

    Order lines with no matching product are included. Derived metrics use monthly revenue rounded to cents, so
    they reconcile with the dashboard. Growth is null if the same month of the prior year has no revenue.
    """
    ytd_window = Window.partitionBy("year").orderBy("month")
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    yoy_growth = F.try_divide(F.col("revenue").cast("double"), "prior_year_revenue") - 1
    return (
        aggregate_dated_orders(
            Extracts(spark, folder).orders, F.sum(line_revenue()).alias("value")
        )
        .groupBy("year", "month")
        .agg(cents(F.sum("value")).alias("revenue"), F.count("*").alias("order_count"))
        .withColumns(
            {
                "avg_order_value": cents(F.col("revenue") / F.col("order_count")),
                "revenue_ytd": round_to_cents_or_null(
                    F.sum("revenue").over(ytd_window)
                ),
                "prior_year_revenue": F.max("revenue").over(prior_year_window),
            }
        )
        .withColumn("yoy_growth", yoy_growth)
    )


def _aggregate_drilldown_cells(orders: Source) -> DataFrame:
    """Aggregate sales at the finest grain, with each cell's contribution to the order count at every rollup level.

    Distinct order counts are not additive across groups. To avoid recounting at each level, lines are first
    aggregated to one row per order, category and country. The first row of each order and its first row in each
    category are then flagged; counts of those flags are additive.
    """
    countries = (
        orders["supplier"]
        .select("id", folded("country"))
        .toDF("supplier_id", "supplier_country")
    )
    products = lookup(get_product_catalog(orders), countries, "supplier_id")
    order_window = Window.partitionBy("order_id").orderBy("category_id")
    return (
        lookup(
            orders["order_detail"],
            products,
            "product_id",
            "inner",
            origin=orders["order_detail"],
        )
        .groupBy("order_id", "category_id", "supplier_country")
        .agg(F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
        .withColumns(
            {
                "part": F.row_number().over(order_window),
                "first_of_category": F.rank().over(order_window),
            }
        )
        .join(get_dated_orders(orders["order_header"]), "order_id")
        .groupBy(*_DRILLDOWN_LEVELS)
        .agg(
            *sum_columns("revenue", "units"),
            F.count("*").alias("orders"),
            F.count_if(F.col("part") == F.col("first_of_category")).alias(
                "category_orders"
            ),
            F.count_if(F.col("part") == 1).alias("whole_orders"),
        )
    )


def sales_drilldown_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by year, category and supplier country (level 3), with subtotals and a grand total (level 0).

    Order lines with no matching product are excluded. An unknown category or country forms its own null group;
    use ``level`` to distinguish it from a subtotal.
    """
    level = F.col("level")
    order_count = F.when(level == 3, F.col("orders")).when(
        level == 2, F.col("category_orders")
    )
    return (
        _aggregate_drilldown_cells(Extracts(spark, folder).orders)
        .rollup(*_DRILLDOWN_LEVELS)
        .agg(
            (len(_DRILLDOWN_LEVELS) - F.bit_count(F.grouping_id())).alias("level"),
            cents(F.sum("revenue")).alias("revenue"),
            total("units").alias("units"),
            *sum_columns("orders", "category_orders", "whole_orders"),
        )
        .withColumn("order_count", order_count.otherwise(F.col("whole_orders")))
        .select("level", *_DRILLDOWN_LEVELS, "revenue", "units", "order_count")
    )


def top_products_per_category(
    spark: SparkSession, folder: str, top: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue for each category and year, with their share of category revenue.

    Ranks are computed separately from totals so that Spark can apply the top-N limit in each task before the shuffle.
    """
    orders = Extracts(spark, folder).orders
    group_keys = ["year", "category_id"]
    product_revenue = (
        get_dated_lines(orders)
        .groupBy("product_id", "year")
        .agg(cents(F.sum(line_revenue())).alias("revenue"))
        .join(get_categorized_products(orders), "product_id")
    )
    revenue_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("revenue"), "product_id")
    )
    category_totals = product_revenue.groupBy(*group_keys).agg(
        F.sum("revenue").cast("double").alias("category_revenue")
    )
    category_share = F.try_divide("revenue", "category_revenue").alias("category_share")
    return (
        product_revenue.withColumn("position", revenue_rank)
        .where(F.col("position") <= top)
        .join(category_totals, group_keys)
        .select(
            *group_keys,
            "position",
            "product_id",
            "product_name",
            "revenue",
            category_share,
        )
    )


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of order value per month. Values are not interpolated.

    Orders are excluded unless at least one line has a non-null price, quantity and discount.
    """
    # The quantile sketch uses doubles, which represent integer cents exactly.
    value_in_cents = (
        (round_to_cents_or_null(F.sum(line_revenue())) * 100)
        .cast("bigint")
        .alias("value")
    )
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = (
        cents(F.get("estimates", index) / 100).alias(name)
        for index, name in enumerate(PERCENTILES)
    )
    return (
        aggregate_dated_orders(Extracts(spark, folder).orders, value_in_cents)
        .where("value IS NOT NULL")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("order_count"),
            estimates.cast("array<decimal(18,0)>").alias("estimates"),
        )
        .select("year", "month", "order_count", *percentiles)
    )
