"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_median_values(
    histogram: DataFrame, by: list[str], value_col: str, frequency_col: str
) -> DataFrame:
    """Add ``middle``, equal to ``value_col`` on the one or two rows at each group's midpoint and null elsewhere.

    The mean of ``middle`` is the group's median, ignoring nulls. ``histogram`` has one row per group and
    distinct value, so the window processes each value once regardless of its frequency.
    """
    window = Window.partitionBy(*by)
    count = F.when(F.isnotnull(value_col), F.col(frequency_col))
    cum_count = F.sum(count).over(
        window.orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    total = F.sum(count).over(window)
    return histogram.withColumn(
        "middle",
        F.when(total.between(2 * (cum_count - count), 2 * cum_count), F.col(value_col)),
    )
