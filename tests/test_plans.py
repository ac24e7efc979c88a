"""Tests for the physical plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starloom.operators.lookups import filter_by_keys
from starloom.operators.skew import salted_join
from starloom.plans.catalogue import BUILDS, REPORTS
from starloom.reports.rental import actor_film_counts
from starloom.reports.sales import top_products_per_category
from starloom.sources.extracts import Extracts
from tests.support.awkward import edge_case_tables

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC) )"
)


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, empty, name
):
    assert not UNSCALABLE_OPERATOR_PATTERN.search(_plan(REPORTS[name](spark, empty)))


@pytest.mark.parametrize(
    "name",
    [
        "star_schema_load",
        "dashboard_measures",
        "store_stock_daily_snapshot",
        "update_current_orders",
        "update_rental_fact",
        "update_sales_mart",
    ],
)
def test_load_and_merge_writes_avoid_unscalable_operators(
    spark, extracts, store, monkeypatch, name
):
    tables = edge_case_tables(seed=1)
    plans = []
    original_init = DataFrameWriter.__init__
    if name.startswith("update_"):
        BUILDS[name](
            spark,
            extracts(**{table: rows[::2] for table, rows in tables.items()}),
            store.root,
        )

    def capture_plan(writer, df):
        plans.append(_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    BUILDS[name](spark, extracts(**tables), store.root)
    assert plans and not any(map(UNSCALABLE_OPERATOR_PATTERN.search, plans))


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(3), range(3)",
        "SELECT sum(id) OVER () FROM range(3)",
        "SELECT rank() OVER (ORDER BY id) FROM range(3)",
    ],
)
def test_pattern_detects_unscalable_operators(spark, statement):
    assert UNSCALABLE_OPERATOR_PATTERN.search(_plan(spark.sql(statement)))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = _plan(actor_film_counts(spark, sample))
    assert "EqualTo(collection,film_actor)" in plan
    assert (
        "ReadSchema: struct<collection:string,film_id:bigint,actor_id:bigint>" in plan
    )


def test_filter_by_keys_pushes_key_range_down_to_scan(spark, sample):
    headers = Extracts(spark, sample).file("order_header")
    plan = _plan(
        filter_by_keys(headers, spark.range(5, 9).toDF("order_id"), "order_id")
    )
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,8)" in plan


def test_salted_join_preserves_column_pruning(spark, sample):
    lines = Extracts(spark, sample).file("order_detail")
    plan = _plan(
        salted_join(
            lines, spark.range(9).toDF("order_id"), "order_id", "inner", hot=[1]
        ).select("quantity")
    )
    assert "ReadSchema: struct<order_id:bigint,quantity:int>" in plan


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample):
    assert "row_number(), 5, Partial" in _plan(top_products_per_category(spark, sample))
