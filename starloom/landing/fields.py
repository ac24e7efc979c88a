"""Conversion reports for source fields that contain date strings or binary data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, read_date_text
from starloom.functions.text import valid_text
from starloom.operators.frames import union_labelled
from starloom.sources.extracts import Extracts
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL

_DATE_FIELDS = ["birth_date", "hire_date"]


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse employee birth and hire dates into dates and date keys, flagging 'missing' or 'unreadable' values."""
    extracts = Extracts(spark, folder)
    employees = {
        PAYROLL.label: extracts.payroll["employee"].selectExpr(
            "emp_no AS source_id", *_DATE_FIELDS
        ),
        ORDERS.label: extracts.orders["employee"].selectExpr(
            "id AS source_id", *_DATE_FIELDS
        ),
    }
    status = (
        F.when(F.isnull("text"), "missing")
        .when(F.isnull("day"), "unreadable")
        .otherwise("ok")
    )
    return (
        union_labelled("source_system", employees)
        .unpivot(["source_system", "source_id"], _DATE_FIELDS, "field", "text")
        .withColumn("day", read_date_text("text"))
        .withColumns({"date_key": date_key("day"), "status": status})
        .drop("text")
    )


def decode_binary_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Decode staff pictures and employee photos to the text stored in documents, and count the dropped bytes."""
    extracts = Extracts(spark, folder)
    binary_fields = {
        RENTAL.label: extracts.rental["staff"].selectExpr(
            "id AS source_id", "picture AS data"
        ),
        ORDERS.label: extracts.orders["employee"].selectExpr(
            "id AS source_id", "photo AS data"
        ),
    }
    return (
        union_labelled("source_system", binary_fields)
        .withColumn("decoded", valid_text("data"))
        .withColumn("dropped_bytes", F.octet_length("data") - F.octet_length("decoded"))
        .drop("data")
    )
