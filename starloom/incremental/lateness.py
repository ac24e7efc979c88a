"""Late-arriving data metrics, used to size the refresh lookback window and decide when a month can be closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import to_month_index
from starloom.operators.frames import union_labelled
from starloom.sources.extracts import Extracts
from starloom.sources.views import get_dated_lines, deduplicate_payments


def _compute_months_late(df: DataFrame, event_time_column: str) -> DataFrame:
    load_month, event_month = (
        to_month_index(F.year(column), F.month(column))
        for column in ("loaded_at", event_time_column)
    )
    return df.where(F.isnotnull(event_time_column)).select(
        F.greatest(load_month - event_month, F.lit(0)).alias("months_late")
    )


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count each table's dated rows by the number of calendar months between event date and load date.

    ``share_arrived`` is the cumulative fraction of rows loaded within that delay. Early rows count as on time,
    payments are deduplicated, and each order header version is measured against its own order date.
    """
    extracts = Extracts(spark, folder)
    delays = {
        "payment": _compute_months_late(
            deduplicate_payments(
                extracts.rental["payment"], "payment_date", "loaded_at"
            ),
            "payment_date",
        ),
        "order_header": _compute_months_late(
            extracts.orders["order_header"], "order_date"
        ),
        "order_detail": _compute_months_late(
            get_dated_lines(extracts.orders), "order_date"
        ),
    }
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("months_late"))
    return (
        union_labelled("table_name", delays)
        .groupBy("table_name", "months_late")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("row_count").over(table_window)
        )
    )
