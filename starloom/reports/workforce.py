"""Reports on departments, payroll and reporting lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, sum_columns, total
from starloom.functions.dates import to_month_index, year_and_month_from_index
from starloom.functions.money import cents, line_revenue
from starloom.operators.frames import union_all, union_labelled
from starloom.operators.hierarchy import Hierarchy
from starloom.operators.intervals import max_covering_rank, without_overlaps
from starloom.operators.lookups import null_if_unmatched
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.systems import Source
from starloom.sources.views import (
    aggregate_dated_orders,
    get_known_employee_periods,
    with_departments,
)

# Default month range (inclusive) of the headcount report.
FIRST_MONTH = date(2013, 1, 1)
LAST_MONTH = date(2024, 12, 1)


def _period_end() -> Column:
    """Return ``to_date``, defaulting to ``date.max`` + 1 day so a null end covers even the open-ended sentinel date."""
    return F.coalesce("to_date", F.date_add(F.lit(date.max), 1))


def payroll_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly payroll by each employee's department as of the salary start date.

    Every salary of a known employee counts exactly once, under a null department if no assignment covers its start.

    If assignments overlap, the one with the latest start is used, with ties broken by the lowest department id.
    """
    payroll = Extracts(spark, folder).payroll
    assignments = with_departments(payroll, "dept_emp").withColumn(
        "to_date", _period_end()
    )
    salaries = (
        payroll["salary"]
        .where("from_date IS NOT NULL")
        .selectExpr("emp_no", "from_date AS day", "amount")
    )
    precedence = F.struct(
        "from_date",
        F.bitwise_not("department_id").alias("lowest_first"),
        "department_id",
    )
    return (
        max_covering_rank(
            assignments,
            salaries,
            ["emp_no"],
            precedence,
            rows=F.count("*"),
            amount=F.sum("amount"),
        )
        .groupBy("emp_no", F.year("day").alias("year"), "winner.department_id")
        .agg(*sum_columns("rows", "amount"))
        .join(payroll["employee"].select("emp_no"), "emp_no")
        .groupBy("year", "department_id")
        .agg(
            F.sum("rows").alias("salary_rows"),
            F.count("*").alias("employees"),
            cents(F.sum("amount")).alias("total_payroll"),
        )
    )


def _first_month_on_or_after(date_column: ColumnOrName) -> Column:
    """Return the index of the first month that starts on or after the given date."""
    return to_month_index(F.year(date_column), F.month(date_column)) + (
        F.dayofmonth(date_column) > 1
    ).cast("int")


def department_headcount_monthly(
    spark: SparkSession,
    folder: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Count distinct employees and managers per department as of the first day of each month.

    Instead of being exploded into one row per month, each period emits a +1 delta at its start month and a -1
    delta at its exclusive end month. A running sum per department gives the counts.
    """
    payroll = Extracts(spark, folder).payroll
    first_index, last_index = (
        F.lit(to_month_index(month.year, month.month))
        for month in (first_month, last_month)
    )
    roles = {
        "headcount": get_known_employee_periods(payroll, "dept_emp"),
        "managers": get_known_employee_periods(payroll, "dept_manager"),
    }
    deltas = (
        union_labelled("role", roles)
        .where("from_date IS NOT NULL")
        .withColumn(
            "start", F.greatest(_first_month_on_or_after("from_date"), first_index)
        )
        .withColumn(
            "stop", F.least(_first_month_on_or_after(_period_end()), last_index + 1)
        )
        .transform(without_overlaps, ["emp_no", "department_id", "role"])
        .selectExpr(
            "department_id", "role", "stack(2, start, 1, stop, -1) AS (month_no, step)"
        )
        .where(F.col("month_no") <= last_index)
    )
    month_spine = (
        payroll["department"]
        .select("id", F.explode(F.sequence(first_index, last_index)))
        .toDF("department_id", "month_no")
    )
    cumulative_window = Window.partitionBy("department_id").orderBy("month_no")
    return (
        union_all([month_spine, deltas])
        .groupBy("department_id", "month_no")
        .agg(
            *(
                total(F.when(F.col("role") == role, F.col("step"))).alias(role)
                for role in roles
            )
        )
        .select(
            "department_id",
            F.make_date(*year_and_month_from_index("month_no"), F.lit(1)).alias(
                "month_start"
            ),
            *(F.sum(role).over(cumulative_window).alias(role) for role in roles),
        )
    )


def get_reporting_lines(orders: Source) -> DataFrame:
    """Return each order system employee as ``node``, with their manager as ``parent`` (null if unmatched)."""
    employees = orders["employee"]
    return null_if_unmatched(
        employees.selectExpr("id AS node", "reports_to AS parent"), "parent", employees
    )


def employee_reporting_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's manager, root, depth and team size. The last three are null in or below a cycle.

    An employee with no matching manager is a root. Team size counts all direct and indirect reports.
    """
    edges = get_reporting_lines(Extracts(spark, folder).orders)
    hierarchy = Hierarchy(edges)
    rooted_nodes = hierarchy.rooted()
    subtree_sizes = hierarchy.subtree_totals(rooted_nodes.withColumn("value", F.lit(1)))
    return edges.join(rooted_nodes.join(subtree_sizes, "node"), "node", "left").select(
        F.col("node").alias("employee_id"),
        F.col("parent").alias("manager_id"),
        F.when(F.isnull("top"), "cycle").otherwise("ok").alias("status"),
        F.col("top").alias("top_id"),
        F.col("depth").cast("int"),
        (F.col("value") - 1).alias("team_size"),
    )


def sales_by_management_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly revenue for each employee and their team (the employee plus all direct and indirect reports).

    Employees in a reporting cycle share one team, in which each sale counts once.
    """
    orders = Extracts(spark, folder).orders
    own_sales = (
        aggregate_dated_orders(orders, F.sum(line_revenue()).alias("value"))
        .groupBy(F.col("employee_id").alias("node"), "year")
        .agg(*sum_columns("value"))
        .join(orders["employee"].selectExpr("id AS node"), "node")
    )
    hierarchy, materialized_sales = run_concurrently(
        spark,
        lambda: Hierarchy(get_reporting_lines(orders)),
        lambda: materialize(own_sales, "own-sales"),
    )
    team_sales = hierarchy.team_totals(
        materialized_sales, by=("year",)
    ).withColumnRenamed("value", "team")
    return team_sales.join(materialized_sales, ["node", "year"], "left").select(
        F.col("node").alias("employee_id"),
        "year",
        cents("value").alias("own_revenue"),
        cents("team").alias("team_revenue"),
    )
