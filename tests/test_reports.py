"""Tests for report properties the reference SQL cannot verify: row order, estimate accuracy and dashboard totals."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.marts.finance import finance_mart_fraction_discount
from starloom.marts.sales import sales_mart_fraction_discount
from starloom.quality.profiles import approx_key_profile
from starloom.reports import rental
from starloom.reports.customers import approx_active_customers
from starloom.reports.dashboards import dashboard_measures
from starloom.reports.sales import PERCENTILES, approx_order_value_percentiles
from starloom.reports.workforce import department_headcount_monthly
from tests.support.compare import assert_rows, query_duckdb, collect_rows
from tests.support.extracts import member, period


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, samples) -> str:
    return (
        str(samples / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def _approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=1)


@pytest.mark.parametrize(
    "report",
    [
        rental.actor_film_counts,
        rental.customers_per_country,
        rental.sales_per_store,
        rental.revenue_per_film_category,
    ],
)
def test_rankings_are_sorted_descending(spark, sample, report):
    values = [row[-1] for row in report(spark, sample).collect()]
    assert len(values) > 1 and values == sorted(values, reverse=True)


def test_rentals_per_month_is_sorted_with_nulls_first(spark, awkward):
    undated, *months = collect_rows(rental.rentals_per_month(spark, awkward))
    assert undated[:2] == (None, None) and months == sorted(months)


def test_actors_are_sorted_by_normalized_name_then_film_count(spark, awkward):
    def name_sort_key(name):
        return (name is not None, (name or "").rstrip(" ").lower())

    rows = rental.actor_category_film_counts(spark, awkward).collect()
    sort_keys = [
        (name_sort_key(row.first_name), name_sort_key(row.last_name), -row.film_count)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_monthly_headcount_counts_each_employee_once_per_requested_month(
    spark, extracts
):
    periods = [
        period("dept_emp", 1, "2001-01-01", "2030-02-01", dept_no="D1"),
        period("dept_emp", 1, "2029-12-01", "2030-02-02", dept_no="d1 "),
        period("dept_manager", 1, "2030-01-02", None, dept_no="d1"),
    ]
    departments = [member("department", 5, code="d1")]
    folder = extracts(
        employee=[{"emp_no": 1}], employee_period=periods, reference_list=departments
    )
    counts = department_headcount_monthly(
        spark, folder, date(2030, 1, 1), date(2030, 3, 1)
    )
    assert_rows(
        counts,
        [
            (5, date(2030, 1, 1), 1, 0),
            (5, date(2030, 2, 1), 1, 1),
            (5, date(2030, 3, 1), 0, 1),
        ],
    )


def test_active_customers_are_estimated_within_five_percent(spark, folder):
    exact = query_duckdb(
        folder,
        """SELECT period, count(*) AS rentals, count(DISTINCT customer_id) AS customers
        FROM rental, unnest([strftime(rental_date, '%Y-%m'), strftime(rental_date, '%Y'), 'all']) periods (period)
        WHERE rental_date IS NOT NULL AND customer_id IN (SELECT id FROM shop_master WHERE collection = 'customer')
        GROUP BY period""",
    )
    expected = sorted(
        (row["period"], row["rentals"], _approx_count(row["customers"]))
        for row in exact.to_pylist()
    )
    assert sorted(collect_rows(approx_active_customers(spark, folder))) == expected


def test_key_profiles_are_estimated_within_five_percent(spark, folder):
    profiles = collect_rows(approx_key_profile(spark, folder))
    assert len(profiles) == 12
    for table, column, *stats in profiles:
        key_expr = (
            f"lower(rtrim({column}, ' '))" if column == "customer_code" else column
        )
        counts_sql = f"SELECT [count(*), count(*) - count({column}), count(DISTINCT {key_expr})] FROM {table}"
        row_count, null_count, distinct_count = (
            query_duckdb(folder, counts_sql).column(0)[0].as_py()
        )
        assert stats == [
            row_count,
            null_count,
            _approx_count(distinct_count) if distinct_count else 0,
        ]


def test_approx_percentiles_are_order_values_within_rank_tolerance(spark, folder):
    exact = query_duckdb(
        folder,
        """SELECT year(order_date) AS year, month(order_date) AS month, list(value ORDER BY value) AS ranked
        FROM (
            SELECT order_id, round(sum(unit_price::DECIMAL(24, 2) * quantity * (1 - discount)), 2) AS value
            FROM order_detail GROUP BY order_id
        )
        JOIN (SELECT DISTINCT ON (order_id) * FROM order_header ORDER BY doc_id DESC) USING (order_id)
        WHERE order_date IS NOT NULL AND value IS NOT NULL
        GROUP BY ALL""",
    )
    by_month = {(row["year"], row["month"]): row["ranked"] for row in exact.to_pylist()}
    estimates = approx_order_value_percentiles(spark, folder).collect()
    assert {(row.year, row.month): row.order_count for row in estimates} == {
        key: len(by_month[key]) for key in by_month
    }
    for row in estimates:
        sorted_values = by_month[row.year, row.month]
        for name, quantile in PERCENTILES.items():
            lower_rank = bisect_left(sorted_values, row[name])
            upper_rank = bisect_right(sorted_values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(sorted_values) - 0.005
                <= quantile
                <= upper_rank / len(sorted_values) + 0.005
            )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_dashboard_breakdowns_reconcile_with_totals(spark, request, data):
    folder = request.getfixturevalue(data)
    measures = dashboard_measures(spark, folder).collect()
    assert len({row[:-1] for row in measures}) == len(measures)

    def sum_measure(
        dimension: str, measure: str, period_filter=lambda period: period == "all"
    ):
        rows = (
            row
            for row in measures
            if (row.dimension, row.measure) == (dimension, measure)
        )
        return sum(row.value or 0 for row in rows if period_filter(row.period))

    (profit,) = (
        finance_mart_fraction_discount(spark, folder).agg(F.sum("profit")).first()
    )
    assert (
        sum_measure("company", "profit")
        == sum_measure("company", "profit", str.isdigit)
        == profit
    )
    assert sum_measure("company", "profit", lambda period: "-" in period) == profit

    (revenue,) = (
        sales_mart_fraction_discount(spark, folder).agg(F.sum("total_revenue")).first()
    )
    assert (
        sum_measure("product_category", "revenue")
        == sum_measure("supplier_country", "revenue")
        == revenue
    )

    counts_sql = (
        "SELECT [(SELECT count(*) FROM rental), count(DISTINCT run_id)] FROM run_log"
    )
    rentals, runs = query_duckdb(folder, counts_sql).column(0)[0].as_py()
    assert (
        sum_measure("store", "rentals")
        == sum_measure("film_rating", "rentals", lambda period: period != "all")
        == rentals
    )
    assert sum_measure("job", "runs") == runs
    assert (
        sum_measure("job", "runs", lambda period: "-" in period or period == "undated")
        == runs
    )

    executions_sql = (
        "SELECT count(DISTINCT event_id) FROM run_log WHERE event_type = 'result'"
    )
    executions = query_duckdb(folder, executions_sql).column(0)[0].as_py()
    assert (
        sum_measure("severity", "executions", lambda period: "-" in period)
        == executions
    )
    assert sum_measure("rule_category", "executions", str.isdigit) == executions
