"""Operators on half-open date intervals, from ``from_date`` (inclusive) to ``to_date`` (exclusive).

Rows are aggregated by day before every window function, so window size is bounded by the date range regardless of
how many periods an owner has. Periods are never joined pairwise or exploded into one row per covered day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, alias_columns
from starloom.operators.frames import union_all


def _preceding_rows_window(owner: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*owner)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _day_number(day: ColumnOrName) -> Column:
    """Return days since the Unix epoch, offset so that the result is never negative."""
    return F.unix_date(day).cast("bigint") + 2**31


def _get_period_endpoints(
    periods: DataFrame, owner: list[str], rank: Column
) -> DataFrame:
    """Return the first and last ``day`` of each period, with their highest differing bit as ``_level``."""
    last_day = F.date_sub("to_date", 1)
    level = (
        F.length(F.bin(_day_number("from_date").bitwiseXOR(_day_number(last_day)))) - 1
    )
    return periods.where("from_date < to_date").select(
        *owner,
        F.explode(F.array("from_date", last_day)).alias("day"),
        level.alias("_level"),
        rank.alias("winner"),
    )


def max_covering_rank(
    periods: DataFrame,
    days: DataFrame,
    owner: list[str],
    rank: Column,
    **aggregates: Column,
) -> DataFrame:
    """For each ``owner`` and ``day`` in ``days``, find the maximum ``rank`` of the owner's periods covering that day.

    The result contains that rank as ``winner`` (null if no period covers the day) and the named ``aggregates``
    over the rows of ``days``. It is partitioned by the first ``owner`` column.

    This is an interval tree encoded as rows. The calendar is split into aligned blocks of 2**level days. At the
    highest level where a period's first and last day fall in different blocks, the period is a suffix of an
    even block followed by a prefix of the next, odd block. A day in an even block is therefore covered by the
    periods that start on or before it, and a day in an odd block by those that end on or after it. Both cases
    reduce to a running maximum. Each day is looked up once per level used by its owner.
    """
    points = (
        union_all([_get_period_endpoints(periods, owner, rank), days])
        .groupBy(*owner, "day", "_level")
        .agg(F.max("winner").alias("winner"), *alias_columns(**aggregates))
        .repartition(owner[0])
    )
    is_query_point = F.isnull("_level")
    used_levels = F.collect_set(F.zeroifnull("_level")).over(Window.partitionBy(*owner))
    points_with_blocks = (
        points.withColumn(
            "_at", F.when(is_query_point, used_levels).otherwise(F.array("_level"))
        )
        .withColumn("_at", F.explode("_at"))
        .withColumn(
            "_block", F.call_function("shiftright", _day_number("day"), F.col("_at"))
        )
    )
    sweep_order = F.when(F.col("_block") % 2 == 0, 1).otherwise(-1) * F.unix_date("day")
    running_window = (
        Window.partitionBy(*owner, "_at", "_block")
        .orderBy(sweep_order, is_query_point)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        points_with_blocks.withColumn("winner", F.max("winner").over(running_window))
        .where(is_query_point)
        .groupBy(*owner, "day")
        .agg(
            F.max("winner").alias("winner"),
            *(F.first(name).alias(name) for name in aggregates),
        )
    )


def with_covered_until(periods: DataFrame, owner: list[str]) -> DataFrame:
    """Return each owner's distinct periods with ``covered_until``, the latest end date of any preceding period.

    Periods are ordered by start date, then end date. Preceding periods are those with an earlier start (aggregated
    by start date) and those with the same start and an earlier end.
    """
    start_keys = [*owner, "from_date"]
    distinct_periods = periods.select(*start_keys, "to_date").distinct()
    prior_end_same_start = F.lag("to_date").over(
        Window.partitionBy(*start_keys).orderBy("to_date")
    )
    max_ends = periods.groupBy(*start_keys).agg(F.max("to_date").alias("longest"))
    prior_ends = max_ends.select(
        *start_keys,
        F.max("longest")
        .over(_preceding_rows_window(owner, "from_date"))
        .alias("earlier_start"),
    )
    return (
        distinct_periods.withColumn("same_start", prior_end_same_start)
        .join(prior_ends, start_keys)
        .select(
            *start_keys,
            "to_date",
            F.greatest("earlier_start", "same_start").alias("covered_until"),
        )
    )


def without_overlaps(
    spans: DataFrame, owner: list[str], num_partitions: int | None = None
) -> DataFrame:
    """Trim half-open ``[start, stop)`` spans to remove overlaps within each owner while preserving coverage.

    Owners are distributed over ``num_partitions`` partitions, defaulting to the session's shuffle partitions.
    """
    longest_spans = (
        spans.where("start < stop")
        .groupBy(*owner, "start")
        .agg(F.max("stop").alias("stop"))
    )
    longest_spans = (
        longest_spans.repartition(num_partitions, *owner)
        if num_partitions
        else longest_spans
    )
    covered_until = F.max("stop").over(_preceding_rows_window(owner, "start"))
    return longest_spans.withColumn("start", F.greatest("start", covered_until)).where(
        "start < stop"
    )
