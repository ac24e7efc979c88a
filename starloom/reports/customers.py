"""Customer reports across the rental and order systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import (
    to_month_index,
    year_and_month,
    year_and_month_from_index,
)
from starloom.functions.money import cents, line_revenue
from starloom.functions.sketches import distinct_sketch, sketch_merge_salt
from starloom.operators.frames import union_labelled
from starloom.operators.lookups import filter_matched
from starloom.sources.extracts import Extracts
from starloom.sources.systems import ORDERS, RENTAL, Source
from starloom.sources.views import (
    get_min_id_by_code,
    get_current_orders,
    lookup_code,
    sum_payments_by_rental,
)


def _aggregate_customer_lifetime(
    customers: DataFrame, transactions: DataFrame, date_column: str
) -> DataFrame:
    activity = transactions.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.min(date_column).cast("date").alias("first_day"),
        F.max(date_column).cast("date").alias("last_day"),
    )
    all_customers = customers.selectExpr("id AS customer_id").join(
        activity, "customer_id", "left"
    )
    return all_customers.withColumns(
        {"transactions": F.zeroifnull("transactions"), "revenue": cents("revenue")}
    )


def _get_customer_orders(orders: Source) -> DataFrame:
    """Return current orders that have lines and a known ``customer_id``, each with its total ``amount``."""
    return (
        orders["order_detail"]
        .groupBy("order_id")
        .agg(F.sum(line_revenue()).alias("amount"))
        .join(get_current_orders(orders["order_header"]), "order_id")
        .transform(
            lookup_code,
            "customer_code",
            get_min_id_by_code(orders["customer"], "customer_id"),
            "inner",
        )
    )


def customer_revenue_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report each customer's rental or order count, revenue, and first and last activity dates.

    Payments are attributed to the renter, regardless of who paid. Orders are matched to customers by code, using
    the lowest id for duplicate codes, and count only if they have lines. Customers with no activity show zeros.
    """
    extracts = Extracts(spark, folder)
    rental_source = extracts.rental
    orders = extracts.orders
    rentals = rental_source["rental"].join(
        sum_payments_by_rental(rental_source["payment"]), "rental_id", "left"
    )
    lifetime_metrics = {
        RENTAL.label: _aggregate_customer_lifetime(
            rental_source["customer"], rentals, "rental_date"
        ),
        ORDERS.label: _aggregate_customer_lifetime(
            orders["customer"], _get_customer_orders(orders), "order_date"
        ),
    }
    return union_labelled("source_system", lifetime_metrics)


def _aggregate_monthly_activity(transactions: DataFrame, date_column: str) -> DataFrame:
    month_index = to_month_index(F.year(date_column), F.month(date_column)).alias(
        "month_no"
    )
    return (
        transactions.where(F.isnotnull(date_column))
        .groupBy("customer_id", month_index)
        .agg(F.count("*").alias("transactions"))
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer cohort retention for the rental and order systems.

    A customer's cohort is the month of their first dated rental or order. Transactions are pre-aggregated by
    customer and month to avoid window skew: even the walk-in customer contributes only one row per month.
    """
    extracts = Extracts(spark, folder)
    rental_source = extracts.rental
    activity = {
        RENTAL.label: _aggregate_monthly_activity(
            rental_source["rental"], "rental_date"
        ).join(
            rental_source["customer"].selectExpr("id AS customer_id"), "customer_id"
        ),
        ORDERS.label: _aggregate_monthly_activity(
            _get_customer_orders(extracts.orders), "order_date"
        ),
    }
    customer_window, cohort_window = (
        Window.partitionBy("source_system", key)
        for key in ("customer_id", "cohort_month")
    )
    return (
        union_labelled("source_system", activity)
        .withColumn("first_month", F.min("month_no").over(customer_window))
        .groupBy(
            "source_system",
            F.make_date(*year_and_month_from_index("first_month"), F.lit(1)).alias(
                "cohort_month"
            ),
            (F.col("month_no") - F.col("first_month")).alias("months_since"),
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            F.count("*").alias("active_customers"),
        )
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report rental counts and approximate distinct customer counts per month, per year and overall.

    Rentals are scanned once to build monthly HLL sketches, which are then merged for each period.
    """
    rental_source = Extracts(spark, folder).rental
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        filter_matched(
            rental_source["rental"].where("rental_date IS NOT NULL"),
            "customer_id",
            rental_source["customer"],
        )
        .groupBy(*year_and_month("rental_date"), sketch_merge_salt())
        .agg(
            F.count("*").alias("rentals"),
            distinct_sketch("customer_id").alias("customers"),
        )
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )
