"""Key profiles of the source tables, for review before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.functions.sketches import distinct_sketch, sketch_merge_salt
from starloom.functions.text import folded
from starloom.operators.frames import (
    create_literal_df,
    count_rows_by_label,
    union_all,
    union_labelled,
)
from starloom.sources.extracts import Extracts

# Key columns to profile in each large table.
PROFILED_KEYS = {
    "rental": ("inventory_id", "customer_id", "staff_id"),
    "payment": ("payment_id", "rental_id", "customer_id", "staff_id"),
    "order_header": ("order_id", "customer_code", "employee_id"),
    "order_detail": ("order_id", "product_id"),
}


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of duplicated values, surplus rows and largest group size for each business key.

    All source rows are counted, including exact duplicates and superseded versions. Null is treated as a key value.
    """
    extracts = Extracts(spark, folder)
    orders = extracts.orders
    payroll = extracts.payroll
    groups = {
        "payment": extracts.rental["payment"].groupBy("payment_id"),
        "order_header": orders["order_header"].groupBy("order_id"),
        "order_detail": orders["order_detail"].groupBy("order_id", "product_id"),
        "employee": payroll["employee"].groupBy("emp_no"),
        "salary": payroll["salary"].groupBy("emp_no", "from_date"),
        "customer_code": orders["customer"].groupBy(folded("code")),
    }
    return count_rows_by_label(
        "check_name",
        {name: group.count().select("count") for name, group in groups.items()},
        total("count").alias("records_checked"),
        F.count_if(F.col("count") > 1).alias("duplicate_keys"),
        total(F.col("count") - 1).alias("surplus_rows"),
        F.zeroifnull(F.max("count")).alias("largest_group"),
    ).drop("row_count")


def _compute_partial_profiles(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Compute each column's row count, null count and HLL sketch per salt bucket in a single scan.

    Strings are compared ignoring case and trailing spaces.
    """
    dtypes = dict(df.dtypes)
    column_stats = []
    for column in columns:
        value = folded(column) if dtypes[column] == "string" else column
        column_stats.append(
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column)).alias("null_count"),
                distinct_sketch(value).alias("sketch"),
            )
        )
    return (
        df.groupBy(sketch_merge_salt())
        .agg(F.array(*column_stats).alias("figures"))
        .select(F.inline("figures"))
    )


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report row, null and approximate distinct counts for each key column of the large source tables."""
    extracts = Extracts(spark, folder)
    partial_profiles = {
        name: _compute_partial_profiles(extracts.file(name), columns)
        for name, columns in PROFILED_KEYS.items()
    }
    keys = [
        {"table_name": name, "column_name": column}
        for name in PROFILED_KEYS
        for column in PROFILED_KEYS[name]
    ]
    all_keys_df = create_literal_df(
        spark, keys, "table_name string, column_name string"
    )
    return (
        union_all([union_labelled("table_name", partial_profiles), all_keys_df])
        .groupBy("table_name", "column_name")
        .agg(
            total("row_count").alias("row_count"),
            total("null_count").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
