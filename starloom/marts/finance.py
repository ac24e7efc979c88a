"""The finance mart: revenue, payroll and profit per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.functions.dates import date_key, month_name, year_and_month_from_key
from starloom.functions.money import Discount, cents, line_revenue
from starloom.marts.tables import STANDALONE_MARTS, SURROGATE_KEYS, get_finance_table
from starloom.operators.frames import union_all
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.views import aggregate_dated_orders, get_dated_salaries
from starloom.warehouse.calendar import get_payroll_date_keys, get_rental_date_keys


def build_finance_mart(
    sales: DataFrame, salaries: DataFrame, *calendars: DataFrame
) -> DataFrame:
    """Build the finance mart by aggregating sales ``revenue`` and salary ``amount`` by the month of ``date_key``.

    The result has a row for every month in ``sales``, ``salaries`` or any of the ``calendars``. The inputs are
    unioned and summed because a join would fan out each sale once per salary on the same day.
    """
    revenue = total("revenue")
    payroll = total("amount")
    return (
        union_all([sales, salaries, *calendars])
        .where("date_key IS NOT NULL")
        .groupBy(*year_and_month_from_key("date_key"))
        .agg(
            cents(revenue).alias("total_revenue"),
            cents(payroll).alias("total_payroll"),
            cents(revenue - payroll).alias("profit"),
        )
        .withColumns(
            {
                "finance_monthly_key": F.col("year") * 100 + F.col("month"),
                "month_name": month_name("month"),
            }
        )
    )


def finance_mart_from_extracts(
    spark: SparkSession, folder: str, target: str | None, discount: Discount
) -> DataFrame:
    """Overwrite the finance mart from extracts, bypassing the warehouse. The gross mart covers the whole calendar.

    Unlike the sales mart, it includes lines with unknown products. Each salary is booked in full in its start month.
    """
    extracts = Extracts(spark, folder)
    orders = aggregate_dated_orders(
        extracts.orders, F.sum(line_revenue(discount)).alias("revenue")
    )
    sales = orders.select(date_key("order_date").alias("date_key"), "revenue")
    if discount is Discount.IGNORED:
        mart = build_finance_mart(
            sales,
            get_payroll_date_keys(extracts),
            get_rental_date_keys(extracts.rental),
        )
    else:
        mart = build_finance_mart(sales, get_dated_salaries(extracts.payroll))
    with TableStore(spark, target).draft() as draft:
        draft.reserve_for(STANDALONE_MARTS)
        return draft.replace(get_finance_table(discount), mart).drop(*SURROGATE_KEYS)


def finance_mart_fraction_discount(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite and return the finance mart, treating each discount as a fraction of the line total."""
    return finance_mart_from_extracts(spark, folder, target, Discount.FRACTION)


def finance_mart_amount_discount(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite and return the finance mart, treating each discount as a fixed amount off the line total."""
    return finance_mart_from_extracts(spark, folder, target, Discount.AMOUNT)


def finance_mart_calendar(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite and return the gross finance mart, which has a row for every month of the warehouse calendar."""
    return finance_mart_from_extracts(spark, folder, target, Discount.IGNORED)
