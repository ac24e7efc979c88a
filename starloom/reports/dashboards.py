"""Dashboard measures in a single long-format table that BI tools can filter and pivot.

Each row holds the ``value`` of a ``measure`` for one ``member`` of a ``dimension`` in a ``period``: a month
(YYYY-MM), a year (YYYY) or 'all'. Facts are pre-aggregated by key and year before they are joined to dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, integer_divide, sum_columns
from starloom.functions.dates import year_and_month
from starloom.functions.money import Discount, line_revenue
from starloom.functions.text import folded
from starloom.governance.metrics import quality_trend, rule_scorecard, run_summary
from starloom.governance.runs import SUCCESS
from starloom.marts.refresh import get_discount_mode, refresh_marts
from starloom.marts.tables import FINANCE_MONTHLY, SALES_MONTHLY
from starloom.operators.frames import union_labelled
from starloom.runtime.concurrency import map_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.store import Snapshot, TableStore
from starloom.sources.systems import SYSTEMS
from starloom.sources.table import Table
from starloom.warehouse import tables
from starloom.warehouse.loads import load_extracts
from starloom.warehouse.writer import with_attributes

DASHBOARD_MEASURES = Table(
    "dashboard_measures",
    """dashboard string NOT NULL, dimension string NOT NULL, member string NOT NULL, period string NOT NULL,
    measure string NOT NULL, value decimal(28,4)""",
)


def _reporting_periods(rows: DataFrame) -> Column:
    """Return an array of the periods a row belongs to: all time, plus its year and month where available."""
    periods = [F.lit("all")]
    if "year" in rows.columns:
        periods.append(
            F.when(F.isnull("year"), "undated").otherwise(
                F.format_string("%04d", "year")
            )
        )
    if "month" in rows.columns:
        periods.append(
            F.when(F.isnotnull("month"), F.format_string("%04d-%02d", "year", "month"))
        )
    return F.array_compact(F.array(*periods))


def _build_panel(
    rows: DataFrame, member: ColumnOrName, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by ``member`` and period, and unpivot them to long format."""
    return (
        rows.withColumn("period", F.explode(_reporting_periods(rows)))
        .groupBy(F.coalesce(member, F.lit("unknown")).alias("member"), "period")
        .agg(
            *(
                measure.cast("decimal(28,4)").alias(name)
                for name, measure in measures.items()
            )
        )
        .unpivot(["member", "period"], list(measures), "measure", "value")
    )


def compute_executive_measures(warehouse: Snapshot) -> DataFrame:
    """Compute company revenue, payroll, profit and margin, plus customer and employee counts by source system."""
    revenue = F.sum("total_revenue")
    profit = F.sum("profit")
    finance_measures = {
        "revenue": revenue,
        "payroll": F.sum("total_payroll"),
        "profit": profit,
        "profit_margin": F.try_divide(profit, revenue),
    }
    customer_panel = _build_panel(
        warehouse.read(tables.DIM_CUSTOMER), "source_system", customers=F.count("*")
    )
    employee_panel = _build_panel(
        warehouse.read(tables.DIM_EMPLOYEE), "source_system", employees=F.count("*")
    )
    panels = {
        "company": _build_panel(
            warehouse.read(FINANCE_MONTHLY), F.lit("all"), **finance_measures
        ),
        "source": customer_panel.union(employee_panel),
    }
    return union_labelled("dimension", panels)


def _build_product_panels(warehouse: Snapshot) -> dict[str, DataFrame]:
    products = (
        warehouse.read(tables.DIM_PRODUCT)
        .transform(
            with_attributes,
            warehouse.read(tables.DIM_CATEGORY),
            category="category_name",
        )
        .transform(
            with_attributes, warehouse.read(tables.DIM_SUPPLIER), country="country"
        )
        .select("product_key", "category", "country")
    )
    product_sales = (
        warehouse.read(SALES_MONTHLY)
        .groupBy("product_key", "year")
        .agg(*sum_columns("total_revenue", "total_units_sold", "total_discount_amount"))
        .join(products, "product_key")
    )
    revenue = F.sum("total_revenue")
    discounts = F.sum("total_discount_amount")
    measures = {
        "revenue": revenue,
        "units_sold": F.sum("total_units_sold"),
        "discount_rate": F.try_divide(discounts, revenue + discounts),
    }
    return {
        "product_category": _build_panel(product_sales, folded("category"), **measures),
        "supplier_country": _build_panel(product_sales, folded("country"), **measures),
    }


def _build_seller_panel(warehouse: Snapshot) -> DataFrame:
    revenue = line_revenue(get_discount_mode(warehouse, SALES_MONTHLY))
    employee_sales = (
        warehouse.read(tables.FACT_SALES)
        .groupBy("employee_key", integer_divide("order_date_key", 10000).alias("year"))
        .agg(F.sum(revenue).alias("revenue"), F.count("*").alias("lines"))
        .transform(with_attributes, warehouse.read(tables.DIM_EMPLOYEE), title="title")
    )
    return _build_panel(
        employee_sales, folded("title"), revenue=F.sum("revenue"), lines=F.sum("lines")
    )


def _build_rental_panel(
    warehouse: Snapshot, dimension: Table, attribute: str
) -> DataFrame:
    rental_totals = (
        warehouse.read(tables.FACT_RENTAL)
        .groupBy(dimension.key, integer_divide("rental_date_key", 10000).alias("year"))
        .agg(F.count("*").alias("rentals"), *sum_columns("amount"))
        .transform(with_attributes, warehouse.read(dimension), name=attribute)
    )
    return _build_panel(
        rental_totals,
        folded("name"),
        rentals=F.sum("rentals"),
        rental_revenue=F.sum("amount"),
    )


def compute_analytical_measures(warehouse: Snapshot) -> DataFrame:
    """Compute sales by product category, supplier country and employee title, and rentals by store and film rating."""
    panels = {
        **_build_product_panels(warehouse),
        "employee_title": _build_seller_panel(warehouse),
        "store": _build_rental_panel(warehouse, tables.DIM_STORE_DEPT, "org_name"),
        "film_rating": _build_rental_panel(warehouse, tables.DIM_PRODUCT, "rating"),
    }
    return union_labelled("dimension", panels)


def compute_governance_measures(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute job success, duration and rejection trends, and data quality results by rule, category and severity."""
    job_panel = _build_panel(
        run_summary(events, rules).select("*", *year_and_month("started_at")),
        "job_name",
        runs=F.count("*"),
        success_rate=F.count_if(F.col("status") == SUCCESS) / F.count("*"),
        avg_duration_seconds=F.avg("duration_seconds"),
        records_rejected=F.sum("records_rejected"),
    )
    totals = {
        name: F.sum(name)
        for name in ("executions", "failed_executions", "errors", "total_failed")
    }
    panels = {
        "job": job_panel,
        "rule": _build_panel(rule_scorecard(events, rules), "rule_name", **totals),
    }
    trend_aggs = {
        name: totals[name] for name in ("executions", "errors", "total_failed")
    }
    panels |= {
        dim: _build_panel(quality_trend(events, rules), dim, **trend_aggs)
        for dim in ("rule_category", "severity")
    }
    return union_labelled("dimension", panels)


def publish_dashboards(
    store: TableStore, events: DataFrame, rules: DataFrame
) -> DataFrame:
    """Rebuild the dashboard measures table from the warehouse, marts and run log, and return its contents."""
    with store.draft() as draft:
        draft.require(tables.FACT_SALES)
        draft.require(SALES_MONTHLY)
        builders = {
            "executive": lambda: compute_executive_measures(draft),
            "analytical": lambda: compute_analytical_measures(draft),
            "governance": lambda: compute_governance_measures(events, rules),
        }

        def write_dashboard(name: str) -> None:
            draft.replace_slice(
                DASHBOARD_MEASURES,
                name,
                builders[name]().withColumn("dashboard", F.lit(name)),
            )

        map_concurrently(store.spark, write_dashboard, builders)
    return draft.read(DASHBOARD_MEASURES)


def dashboard_measures(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse, refresh its marts, and publish the dashboard measures."""
    extracts = Extracts(spark, folder)
    store = TableStore(spark, target)
    load_extracts(extracts, store, *SYSTEMS.values())
    refresh_marts(store, Discount.FRACTION)
    return publish_dashboards(store, extracts.file("run_log"), extracts.rules())
