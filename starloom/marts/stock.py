"""Daily stock snapshot per store: copies owned, rented, returned, checked out and overdue.

Instead of being exploded into one row per day, each rental becomes a +1 delta on its first day and a -1 delta after
its last. Deltas are aggregated by store and day before the running sum, so each window partition has at most one row
per day. Days without a delta are forward-filled last, as rows stream out, so no task has to buffer them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.functions.dates import date_key
from starloom.operators.frames import union_all
from starloom.operators.intervals import without_overlaps
from starloom.operators.lookups import filter_matched, lookup
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions
from starloom.runtime.sizes import estimate_size_bytes
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import Source
from starloom.sources.table import Table

STORE_STOCK = Table(
    "store_stock_daily",
    """store_id bigint NOT NULL, date_key int NOT NULL, copies_owned bigint NOT NULL, rented bigint NOT NULL,
    returned bigint NOT NULL, copies_out bigint NOT NULL, copies_overdue bigint NOT NULL""",
    slice_by="date_key div 100",
)
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 12, 31)

# Target bytes of materialized rentals per task. Bounds the interval and delta sorts even with few shuffle partitions.
RENTAL_BYTES_PER_TASK = 2**22

_FLOWS = ("rented", "returned")
_LEVELS = ("copies_owned", "copies_out", "copies_overdue")


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date")).cast("bigint")


def _get_rental_intervals(rental_source: Source, inventory: DataFrame) -> DataFrame:
    """Return the rentals of the copies in ``inventory``, with ``began``, ``ended`` and ``overdue`` as epoch days."""
    durations = lookup(
        inventory, rental_source["film"].select("film_id", "rental_duration"), "film_id"
    )
    days = {
        "began": _epoch_day(F.col("rental_date")),
        "ended": _epoch_day(F.col("return_date")),
    }
    rentals = (
        rental_source["rental"]
        .withColumns(days)
        .where("coalesce(ended, began) >= began")
    )
    overdue = "IF(rental_duration < 0, began, began + rental_duration + 1) AS overdue"
    return lookup(rentals, durations, "inventory_id", "inner").selectExpr(
        "store_id", "inventory_id", *days, overdue
    )


def _steps(
    rentals: DataFrame, period_start: Column, period_end: Column, num_partitions: int
) -> DataFrame:
    """Convert rentals to deltas (``step``) per store, ``measure`` and ``day``. Overlaps count once per copy."""
    starts = (
        "stack(2, 'copies_out', began, 'copies_overdue', overdue) AS (measure, start)"
    )
    intervals = rentals.withColumn("stop", F.least("ended", period_end + 1)).selectExpr(
        "store_id", "inventory_id", "stop", starts
    )
    clipped_intervals = intervals.dropna(subset="start").withColumn(
        "start", F.greatest("start", period_start)
    )
    disjoint_intervals = without_overlaps(
        clipped_intervals, ["inventory_id", "store_id", "measure"], num_partitions
    )
    flows = "stack(2, 'rented', began, 'returned', ended) AS (measure, day)"
    return union_all(
        [
            disjoint_intervals.selectExpr(
                "store_id", "measure", "stack(2, start, 1, stop, -1) AS (day, step)"
            ),
            rentals.selectExpr("store_id", flows, "1 AS step"),
        ]
    )


def _forward_fill_daily(changes: DataFrame, period_end: Column) -> DataFrame:
    """Compute running stock levels per store and forward-fill them to ``period_end``. Flows are 0 on filled days."""
    store_window = Window.partitionBy("store_id").orderBy("day")
    running_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fill_until = F.coalesce(F.lead("day").over(store_window) - 1, period_end)
    return (
        changes.withColumns(
            {
                "until": fill_until,
                **{name: F.sum(name).over(running_window) for name in _LEVELS},
            }
        )
        .withColumnRenamed("day", "changed")
        .withColumn("day", F.explode(F.sequence("changed", "until")))
        .withColumns({name: F.expr(f"IF(day = changed, {name}, 0)") for name in _FLOWS})
    )


def build_daily_stock(
    rental_source: Source, first_day: date, last_day: date
) -> DataFrame:
    """Build one stock row per store and day in the period, including days with no activity.

    A copy is checked out from its rental date through the day before its return, and overdue once it exceeds the
    film's rental duration. Rentals with no rental date, or returned on a day before it, are ignored.
    """
    if first_day > last_day:
        raise ValueError(f"the period from {first_day} to {last_day} runs backward")
    period_start = _epoch_day(F.lit(first_day))
    period_end = _epoch_day(F.lit(last_day))
    inventory = filter_matched(
        rental_source["inventory"], "store_id", rental_source["store"]
    )
    owned = inventory.selectExpr(
        "store_id", "'copies_owned' AS measure", "1 AS step"
    ).withColumn("day", period_start)
    store_seed_rows = rental_source["store"].select(
        F.col("id").alias("store_id"), period_start.alias("day")
    )
    rentals = materialize(_get_rental_intervals(rental_source, inventory), "loans")
    num_partitions = max(
        get_shuffle_partitions(rentals.sparkSession),
        estimate_size_bytes(rentals) // RENTAL_BYTES_PER_TASK,
    )
    return (
        union_all(
            [
                _steps(rentals, period_start, period_end, num_partitions),
                owned,
                store_seed_rows,
            ]
        )
        .where(F.col("day").between(period_start, period_end))
        .groupBy("store_id", "day")
        .agg(
            *(
                total(F.when(F.col("measure") == name, F.col("step"))).alias(name)
                for name in _FLOWS + _LEVELS
            )
        )
        .repartition(num_partitions, "store_id")
        .transform(_forward_fill_daily, period_end)
        .withColumn(
            "date_key", date_key(F.date_from_unix_date(F.col("day").cast("int")))
        )
        .select(STORE_STOCK.columns)
    )


def store_stock_daily_snapshot(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Overwrite and return a date range of the daily stock snapshot. Rows outside the range are preserved."""
    daily_stock = build_daily_stock(Extracts(spark, folder).rental, first_day, last_day)
    first_key, last_key = (
        day.year * 10000 + day.month * 100 + day.day for day in (first_day, last_day)
    )
    in_period = F.col("date_key").between(first_key, last_key)
    with TableStore(spark, target).draft() as draft:
        months = [
            name
            for name in draft.slices(STORE_STOCK)
            if first_key // 100 <= int(name) <= last_key // 100
        ]
        draft.replace_slices(
            STORE_STOCK,
            months,
            daily_stock,
            draft.read(STORE_STOCK, months).where(~in_period),
        )
    return draft.read(STORE_STOCK).where(in_period)
