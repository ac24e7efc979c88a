"""Build an SCD Type 2 employee history from salary, title and department periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_DATE
from starloom.operators.frames import union_labelled
from starloom.operators.intervals import max_covering_rank
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import Source
from starloom.sources.table import Table
from starloom.sources.views import with_departments

EMPLOYEE_VERSIONS = Table(
    "employee_versions",
    """emp_no bigint NOT NULL, valid_from date NOT NULL, valid_to date NOT NULL, amount decimal(12,2), title string,
    department_id bigint, is_current int NOT NULL""",
)

# Source collection that provides the periods for each tracked attribute.
_COLLECTION_BY_ATTRIBUTE = {
    "amount": "salary",
    "title": "title",
    "department_id": "dept_emp",
}


def _get_attribute_periods(payroll: Source) -> DataFrame:
    """Return non-empty periods with a non-null value, labelled with the ``attribute`` they set."""
    end_date = F.coalesce("to_date", F.lit(OPEN_END_DATE)).alias("to_date")
    periods_by_attribute = {
        attribute: with_departments(payroll, collection)
        .dropna(subset=["emp_no", attribute])
        .select("emp_no", "from_date", end_date, attribute)
        for attribute, collection in _COLLECTION_BY_ATTRIBUTE.items()
    }
    return union_labelled("attribute", periods_by_attribute).where(
        "from_date < to_date"
    )


def _get_change_points(periods: DataFrame) -> DataFrame:
    """Return one row per employee and period boundary date, with the attributes that may change on that date.

    Values are wrapped in an array to distinguish a change to null from no change.
    """
    boundary_dates = periods.select(
        "emp_no", "attribute", F.explode(F.array("from_date", "to_date")).alias("day")
    )
    effective_values = max_covering_rank(
        periods,
        boundary_dates,
        ["emp_no", "attribute"],
        F.struct("from_date", *_COLLECTION_BY_ATTRIBUTE),
    )
    agg_exprs = (
        F.first(
            F.when(F.col("attribute") == name, F.array(f"winner.{name}")),
            ignorenulls=True,
        ).alias(name)
        for name in _COLLECTION_BY_ATTRIBUTE
    )
    return effective_values.groupBy("emp_no", "day").agg(*agg_exprs)


def build_employee_versions(payroll: Source) -> DataFrame:
    """Build one version per known employee and maximal date range with the same salary, title and department.

    When periods for an attribute overlap, the latest start date takes precedence, with ties broken by highest value.
    """
    employee_window = Window.partitionBy("emp_no").orderBy("day")
    tracked_values = F.struct(*_COLLECTION_BY_ATTRIBUTE)
    return (
        _get_change_points(_get_attribute_periods(payroll))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(employee_window)[0]
                for name in _COLLECTION_BY_ATTRIBUTE
            }
        )
        .withColumn(
            "continues",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(employee_window)),
        )
        .where("NOT continues")
        .withColumns(
            {
                "valid_from": F.col("day"),
                "valid_to": F.lead("day").over(employee_window),
            }
        )
        .dropna(how="all", subset=list(_COLLECTION_BY_ATTRIBUTE))
        .join(payroll["employee"], "emp_no", "left_semi")
        .withColumn("is_current", (F.col("valid_to") == OPEN_END_DATE).cast("int"))
    )


def employee_history_versions(
    spark: SparkSession, input_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the versioned employee table."""
    return TableStore(spark, target).replace(
        EMPLOYEE_VERSIONS, build_employee_versions(Extracts(spark, input_dir).payroll)
    )
