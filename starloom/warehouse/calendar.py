"""The shared, append-only date dimension, containing the dates that the warehouse references."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName
from starloom.functions.dates import (
    date_key,
    day_name,
    date_from_key,
    month_name,
    read_date_text,
    sunday_week_of_year,
)
from starloom.operators.frames import (
    WriteFn,
    create_literal_df,
    union_all,
    write_with_metrics,
)
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL, Source, SourceSystem
from starloom.sources.views import aggregate_dated_orders, get_all_employee_periods
from starloom.warehouse.tables import DIM_DATE
from starloom.warehouse.writer import loading

_SATURDAY = 5


def with_calendar_attributes(df: DataFrame) -> DataFrame:
    """Add calendar attributes derived from the ``date_key`` column."""
    full_date = F.col("full_date")
    return df.withColumn("full_date", date_from_key("date_key")).withColumns(
        {
            "year": F.year(full_date),
            "quarter": F.quarter(full_date),
            "month": F.month(full_date),
            "day": F.dayofmonth(full_date),
            "day_name": day_name(full_date),
            "month_name": month_name(F.month(full_date)),
            "week_of_year": sunday_week_of_year(full_date),
            "is_weekend": (F.weekday(full_date) >= _SATURDAY).cast("int"),
        }
    )


def unpivot_date_keys(df: DataFrame, *key_columns: ColumnOrName) -> DataFrame:
    """Unpivot date key columns into one ``date_key`` column in a single scan."""
    return df.select(F.explode(F.array(*key_columns)).alias("date_key"))


def unpivot_dates_to_keys(df: DataFrame, *date_columns: ColumnOrName) -> DataFrame:
    """Convert date or timestamp columns to date keys and unpivot them into one ``date_key`` column."""
    return unpivot_date_keys(df, *map(date_key, date_columns))


def create_date_keys_df(spark: SparkSession, *key_lists: list[int]) -> DataFrame:
    """Create a DataFrame of the distinct ``date_key`` values in the given lists."""
    return create_literal_df(
        spark,
        [{"date_key": key} for key in sorted(set().union(*key_lists))],
        "date_key int",
    )


def write_and_collect_date_keys(
    df: DataFrame, write_fn: WriteFn, *key_columns: str
) -> DataFrame:
    """Write ``df`` and return the distinct values of ``key_columns`` as one ``date_key`` column, without a second scan.

    Each task reports only its distinct keys, so the collected size is bounded by the number of dates, not rows.
    """
    _, *key_lists = write_with_metrics(df, write_fn, *map(F.collect_set, key_columns))
    return create_date_keys_df(df.sparkSession, *key_lists)


def append_missing_dates(
    txn: Transaction, date_keys_by_system: Mapping[SourceSystem, DataFrame]
) -> None:
    """Append missing date keys to the date dimension, setting ``added_by`` to the first system that supplies each."""
    candidates = union_all(
        date_keys.withColumn("turn", F.lit(priority))
        for priority, date_keys in enumerate(date_keys_by_system.values())
    )
    first_system = F.get(
        F.lit([system.label for system in date_keys_by_system]), F.min("turn")
    )
    date_keys = (
        candidates.groupBy("date_key")
        .agg(first_system.alias("added_by"))
        .where("date_key IS NOT NULL")
    )
    txn.append(
        DIM_DATE,
        with_calendar_attributes(
            date_keys.join(txn.read(DIM_DATE), "date_key", "left_anti")
        ),
    )


def get_rental_date_keys(shop: Source) -> DataFrame:
    """Return the date keys used by the rental load: rental and return dates."""
    return unpivot_dates_to_keys(shop["rental"], "rental_date", "return_date")


def get_order_date_keys(orders: Source) -> DataFrame:
    """Return the date keys used by the order load: the dates of orders with at least one line."""
    return unpivot_dates_to_keys(
        aggregate_dated_orders(orders, F.count("*")), "order_date"
    )


def get_payroll_date_keys(extracts: Extracts) -> DataFrame:
    """Return the date keys used by the payroll load: hire dates and the start and end dates of loaded periods.

    Rows for salary start dates also include the salary ``amount``.
    """
    hire_dates = extracts.payroll["employee"].select(
        read_date_text("hire_date").alias("hired")
    )
    salary = F.when(F.col("collection") == "salary", F.col("amount"))
    period_bounds = F.stack(
        F.lit(2), date_key("from_date"), salary, date_key("to_date")
    ).alias("date_key", "amount")
    periods = get_all_employee_periods(
        extracts.file("employee_period"), extracts.payroll
    )
    return union_all(
        [unpivot_dates_to_keys(hire_dates, "hired"), periods.select(period_bounds)]
    )


def dim_date_calendar(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Populate the date dimension with every date used by the three warehouse loads, and return it."""
    extracts = Extracts(spark, folder)
    date_keys_by_system = {
        RENTAL: get_rental_date_keys(extracts.rental),
        ORDERS: get_order_date_keys(extracts.orders),
        PAYROLL: get_payroll_date_keys(extracts),
    }
    with loading(TableStore(spark, target)) as load:
        append_missing_dates(load.draft, date_keys_by_system)
    return load.draft.read(DIM_DATE).drop("added_by")


def dim_date_insert_absent(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Insert missing dates from each system's raw extracts in turn, and return each date with the system that added it.

    The last load runs twice to simulate a scheduler retry; the second run inserts nothing.
    """
    extracts = Extracts(spark, folder)
    store = TableStore(spark, target)
    date_keys_by_system = {
        RENTAL: get_rental_date_keys(extracts.rental),
        ORDERS: unpivot_dates_to_keys(extracts.file("order_header"), "order_date"),
        PAYROLL: unpivot_dates_to_keys(
            extracts.file("employee_period"), "from_date", "to_date"
        ),
    }
    for system in (RENTAL, ORDERS, PAYROLL, PAYROLL):
        with loading(store) as load:
            append_missing_dates(load.draft, {system: date_keys_by_system[system]})
    return store.read(DIM_DATE).select("date_key", "full_date", "added_by")
