"""Skew-tolerant helpers for joining group statistics and numbering rows within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize

# Broadcast threshold, in numeric values (rows times columns) of eight bytes each.
MAX_BROADCAST_NUMBERS = 2**21

# A run is one group's rows written by one task. ``monotonically_increasing_id`` shifts the partition ID by 33 bits.
_RUN, _TASK_SHIFT = ["group", "task"], 33


def group_key(*columns: str) -> Column:
    """Hash the columns into a numeric ``group`` key, treating null as a distinct value."""
    return F.xxhash64(*map(F.isnull, columns), *columns).alias("group")


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() * len(df.columns) <= MAX_BROADCAST_NUMBERS


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialized numeric stats on ``group``. Runs a count, then broadcasts them if small or else salts hot keys."""
    if _is_broadcastable(stats_df):
        return rows.join(F.broadcast(stats_df), "group", how)
    return lookup(rows, stats_df, "group", how, origin=rows)


def number_rows_within_groups(
    rows: DataFrame, group_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Number rows consecutively from 0 per group. Return (``row``, ``number``) and (``group``, ``count``) DataFrames.

    ``group_col`` must be a non-null integer. Each task numbers and materializes its own run of each group, so numbers
    are stable across task failures. Only run sizes are summed. If a count shows that the run offsets can be broadcast,
    the rows are not shuffled; otherwise they are joined by run, so no join key has more than one task's rows.
    """
    sorted_df = rows.select(
        F.struct("*").alias("row"), group_col.alias("group")
    ).sortWithinPartitions("group")
    indexed_df = materialize(
        sorted_df.withColumn("serial", F.monotonically_increasing_id()), "numbered-rows"
    )
    indexed_df = indexed_df.withColumn("task", F.shiftright("serial", _TASK_SHIFT))

    runs_df = indexed_df.groupBy(_RUN).agg(
        F.count("*").alias("count"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("task")
    ) - F.col("count")
    runs_df = materialize(
        runs_df.select(
            *_RUN, "count", (preceding_count - F.col("first")).alias("shift")
        ),
        "numbered-runs",
    )
    offsets_df = runs_df.drop("count")
    joined_df = (
        indexed_df.join(F.broadcast(offsets_df), _RUN)
        if _is_broadcastable(offsets_df)
        else lookup(indexed_df, offsets_df, _RUN, "inner")
    )
    group_counts_df = runs_df.groupBy("group").agg(F.sum("count").alias("count"))
    return joined_df.selectExpr("row", "serial + shift AS number"), group_counts_df
