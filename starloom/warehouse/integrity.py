"""Referential integrity checks for the warehouse, since file-based tables cannot enforce foreign key constraints."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import integer_divide, total
from starloom.operators.frames import (
    create_literal_df,
    count_rows_by_label,
    union_all,
    union_labelled,
)
from starloom.operators.lookups import count_key_references
from starloom.runtime.errors import LoadRefused
from starloom.sources.extracts import Extracts
from starloom.sources.store import Snapshot, TableStore
from starloom.sources.systems import KEYS_PER_SYSTEM, SYSTEMS
from starloom.sources.table import Table
from starloom.warehouse.loads import load_extracts
from starloom.warehouse.tables import ALL_TABLES, DIM_DATE, DIM_EMPLOYEE, DIMENSIONS

# Foreign key columns whose names differ from the dimension key they reference.
_ROLE_PLAYING_DIMENSIONS = {
    "manager_key": DIM_EMPLOYEE,
    "order_date_key": DIM_DATE,
    "rental_date_key": DIM_DATE,
    "return_date_key": DIM_DATE,
    "valid_from_key": DIM_DATE,
    "valid_to_key": DIM_DATE,
}


def foreign_keys(table: Table) -> dict[str, Table]:
    """Map each of the table's foreign key columns to the dimension it references."""
    parents = {
        dimension.key: dimension for dimension in DIMENSIONS if dimension != table
    } | _ROLE_PLAYING_DIMENSIONS
    return {column: parents[column] for column in table.columns if column in parents}


def _contiguous_key_ranges(parent_dfs: Mapping[str, DataFrame]) -> list[Row]:
    """Return ``key_column``, ``low`` and ``high`` for each per-system key range with no gaps or duplicates."""
    keys = union_labelled(
        "key_column",
        {
            key: parent_df.select(key).toDF("key")
            for key, parent_df in parent_dfs.items()
        },
    )
    unique_keys = keys.groupBy("key_column", "key").count().where("count = 1")
    key_ranges = unique_keys.groupBy(
        "key_column", integer_divide("key", KEYS_PER_SYSTEM)
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.count("*").alias("keys"),
    )
    return (
        key_ranges.where("keys = high - low + 1")
        .select("key_column", "low", "high")
        .collect()
    )


def out_of_range_conditions(parent_dfs: Mapping[str, DataFrame]) -> dict[str, Column]:
    """Build a predicate per key column that matches non-null keys outside the contiguous ranges of unique keys.

    These predicates are pushed down to the scan, which skips data whose min/max statistics fall within a range.
    """
    conditions = {key: F.isnotnull(key) for key in parent_dfs}
    for key, low, high in _contiguous_key_ranges(parent_dfs):
        conditions[key] &= ~F.col(key).between(low, high)
    return conditions


def _columns_with_out_of_range_keys(
    df: DataFrame, parent_dfs: Mapping[str, DataFrame]
) -> list[str]:
    """Return the key columns with at least one value matching :func:`out_of_range_conditions`."""
    conditions = out_of_range_conditions(parent_dfs)
    counts = (
        df.where(reduce(operator.or_, conditions.values()))
        .agg(*map(F.count_if, conditions.values()))
        .first()
    )
    return [key for key, count in zip(conditions, counts) if count]


def validate_foreign_keys(
    warehouse: Snapshot, df: DataFrame, *dimensions: Table
) -> None:
    """Raise ``LoadRefused`` unless every foreign key to ``dimensions`` is null or matches exactly one member.

    Values within a contiguous range of unique dimension keys are known to be valid. Only columns with values outside
    those ranges, for example from a system with retired keys, need a per-key aggregation.
    """
    parent_dfs = {dimension.key: warehouse.read(dimension) for dimension in dimensions}
    if not (columns_to_check := _columns_with_out_of_range_keys(df, parent_dfs)):
        return
    reference_counts = count_key_references(
        df, {key: parent_dfs[key] for key in columns_to_check}
    )
    if violation := reference_counts.where(
        "key IS NOT NULL AND rows > 0 AND members <> 1"
    ).first():
        raise LoadRefused(
            f"{violation.key_column} {violation.key} of {violation.rows} rows names {violation.members} members"
        )


def key_integrity_report(warehouse: Snapshot) -> DataFrame:
    """Count null, dangling and ambiguous references, and the distinct members referenced, for each foreign key."""
    table_dfs = {table: warehouse.read(table) for table in ALL_TABLES}
    reference_counts, declared_keys = {}, []
    for table in ALL_TABLES:
        if parent_dfs := {
            column: table_dfs[parent] for column, parent in foreign_keys(table).items()
        }:
            reference_counts[table.name] = count_key_references(
                table_dfs[table], parent_dfs
            )
            declared_keys += [
                {"table_name": table.name, "key_column": column}
                for column in parent_dfs
            ]

    row_count = F.col("rows")
    member_count = F.col("members")
    has_key = F.isnotnull("key")
    declared_keys_df = create_literal_df(
        warehouse.spark, declared_keys, "table_name string, key_column string"
    )
    return (
        union_all([union_labelled("table_name", reference_counts), declared_keys_df])
        .groupBy("table_name", "key_column")
        .agg(
            total(F.when(~has_key, row_count)).alias("null_rows"),
            total(F.when(has_key & (member_count == 0), row_count)).alias(
                "dangling_rows"
            ),
            total(F.when(has_key & (member_count > 1), row_count)).alias(
                "ambiguous_rows"
            ),
            F.count_if(has_key & (member_count > 0) & (row_count > 0)).alias(
                "members_used"
            ),
        )
    )


def warehouse_key_integrity(
    spark: SparkSession, input_dir: str, target: str | None = None
) -> DataFrame:
    """Load all three systems and audit every foreign key. A valid load has no dangling or ambiguous references."""
    return key_integrity_report(
        load_extracts(
            Extracts(spark, input_dir), TableStore(spark, target), *SYSTEMS.values()
        )
    )
