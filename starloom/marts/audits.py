"""Mart audits: source-to-mart reconciliation and comparisons with alternative calculations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import any_of, total
from starloom.functions.dates import date_key, year_and_month_from_key
from starloom.functions.money import Discount, cents, line_revenue
from starloom.operators.frames import union_all
from starloom.operators.lookups import flag_unknown, lookup
from starloom.operators.skew import HotKeyProfile
from starloom.sources.extracts import Extracts
from starloom.sources.views import (
    LINE_MEASURES,
    get_current_orders,
    aggregate_dated_orders,
    get_dated_salaries,
)

_DISCOUNT_MODE_BY_COLUMN = {
    "revenue_fraction": Discount.FRACTION,
    "revenue_amount": Discount.AMOUNT,
    "revenue_gross": Discount.IGNORED,
}


def source_to_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all source order lines by year and outcome: 'complete' or the first failed check.

    The line counts sum to the extract's row count. Lines with a null measure are still included in the mart, but
    do not contribute to aggregates that depend on that measure.
    """
    orders = Extracts(spark, folder).orders
    headers = get_current_orders(orders["order_header"]).selectExpr(
        "order_id", "year(order_date) AS year", "true AS found"
    )
    line_profile = HotKeyProfile(orders["order_detail"], "order_id", "product_id")
    outcome = (
        F.when(F.isnull("found"), "no_header")
        .when(F.isnull("year"), "no_date")
        .when(F.col("no_product"), "unknown_product")
        .when(any_of(map(F.isnull, LINE_MEASURES)), "null_measure")
        .otherwise("complete")
    )
    return (
        flag_unknown(
            line_profile.rows,
            "no_product",
            "product_id",
            orders["product"],
            origin=line_profile,
        )
        .transform(lookup, headers, "order_id", origin=line_profile)
        .groupBy("year", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            cents(F.sum(line_revenue())).alias("revenue"),
        )
    )


def revenue_formula_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue under each discount mode, and the spread between the highest and lowest.

    Each mode skips only the lines missing a value it needs, so a line with a null discount counts only towards gross.
    """
    revenue_aggs = (
        F.sum(line_revenue(discount)).alias(name)
        for name, discount in _DISCOUNT_MODE_BY_COLUMN.items()
    )
    return (
        aggregate_dated_orders(Extracts(spark, folder).orders, *revenue_aggs)
        .groupBy("year", "month")
        .agg(*(cents(F.sum(name)).alias(name) for name in _DISCOUNT_MODE_BY_COLUMN))
        .withColumn(
            "spread",
            cents(
                F.greatest(*_DISCOUNT_MODE_BY_COLUMN)
                - F.least(*_DISCOUNT_MODE_BY_COLUMN)
            ),
        )
    )


def finance_mart_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much a finance mart that joins sales to salaries by day overstates gross revenue and payroll.

    That many-to-many join duplicates each sale once per salary on the same day, and vice versa. The audit reproduces
    the inflated totals without running the join, by multiplying each side's daily sum by the other's daily row count.
    """
    extracts = Extracts(spark, folder)
    orders = aggregate_dated_orders(
        extracts.orders,
        F.sum(line_revenue(Discount.IGNORED)).alias("revenue"),
        F.count("*").alias("lines"),
    )
    sales = orders.select(date_key("order_date").alias("date_key"), "revenue", "lines")
    salaries = get_dated_salaries(extracts.payroll).withColumn("salaries", F.lit(1))
    daily_totals = (
        union_all([sales, salaries])
        .groupBy("date_key")
        .agg(
            total("revenue").alias("revenue"),
            total("amount").alias("payroll"),
            *(
                F.coalesce(F.sum(count_col), F.lit(1)).alias(count_col)
                for count_col in ("lines", "salaries")
            ),
        )
    )
    fanout_revenue = F.col("revenue") * F.col("salaries")
    fanout_payroll = F.col("payroll") * F.col("lines")
    return daily_totals.groupBy(*year_and_month_from_key("date_key")).agg(
        cents(F.sum("revenue")).alias("total_revenue"),
        cents(F.sum("payroll")).alias("total_payroll"),
        F.sum(fanout_revenue).cast("decimal(28,2)").alias("legacy_revenue"),
        F.sum(fanout_payroll).cast("decimal(28,2)").alias("legacy_payroll"),
        F.sum(fanout_revenue - fanout_payroll)
        .cast("decimal(28,2)")
        .alias("legacy_profit"),
    )
