"""Helpers for creating, combining and writing DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Writes a DataFrame and returns the stored rows.
WriteFn = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's label as ``label_col``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_literal_df(spark: SparkSession, records: list[dict], ddl: str) -> DataFrame:
    """Create a small DataFrame of log or registry records in the JVM, to avoid starting a Python worker."""
    records_json = F.lit(json.dumps(records, default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, f"array<struct<{ddl}>>"))
    )


def write_with_metrics(df: DataFrame, write_fn: WriteFn, *aggregates: Column) -> tuple:
    """Return the result of ``write_fn``, followed by the value of each aggregate as observed during the write."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    written_df = write_fn(
        df.observe(
            observation,
            *(aggregate.alias(name) for aggregate, name in zip(aggregates, names)),
        )
    )
    metrics = observation.get
    return written_df, *(metrics[name] for name in names)


def write_with_count(df: DataFrame, write_fn: WriteFn) -> tuple[DataFrame, int]:
    """Write ``df`` and return the result of ``write_fn`` and the row count."""
    return write_with_metrics(df, write_fn, F.count("*"))


def count_rows_by_label(
    label_col: str, dfs: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return the label and ``row_count`` of each DataFrame, including empty ones, using a single aggregation.

    If additional ``aggregates`` are given, columns with the same name must have the same type in all DataFrames.
    """
    marked_dfs = {
        label: (df if aggregates else df.select()).withColumn("_row", F.lit(1))
        for label, df in dfs.items()
    }
    combined = union_labelled(label_col, marked_dfs)
    labels = create_literal_df(
        combined.sparkSession,
        [{label_col: label} for label in dfs],
        f"{label_col} string",
    )
    return (
        union_all([combined, labels])
        .groupBy(label_col)
        .agg(F.count("_row").alias("row_count"), *aggregates)
    )
