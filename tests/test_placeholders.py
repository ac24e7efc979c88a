"""Tests for late-arriving dimensions, where sales are loaded before their master data."""

import pytest

from starloom.cli.main import main
from starloom.runtime.errors import LoadRefused
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import KEYS_PER_SYSTEM
from starloom.sources.table import Table
from starloom.warehouse.integrity import validate_foreign_keys
from starloom.warehouse.placeholders import (
    ADDED,
    COMPLETED,
    PLACEHOLDER,
    load_master_data,
    load_sales_first,
    member_states,
)
from starloom.warehouse.tables import DIM_PRODUCT, DIM_SUPPLIER, FACT_SALES
from tests.support.compare import assert_rows, row_multiset
from tests.support.extracts import header, order_line, member
from tests.support.work import rows_handled


def test_master_data_fills_placeholders_without_rewriting_fact_table(
    spark, extracts, store
):
    sales = extracts(
        order_header=[
            header(1, 1, None, customer_code="old", employee_id=404),
            header(2, 1, None, customer_code="AB ", employee_id=5),
            header(3, 2, "2024-01-05", customer_code="zz"),
            header(4, 3, None, customer_code="idle"),
        ],
        order_detail=[
            order_line(1, 1),
            order_line(1, 1),
            order_line(2, 9),
            order_line(2, None),
            order_line(404, 8),
        ],
    )
    master_data = extracts(
        order_master=[
            member("customer", 7, code="ab", name="Later"),
            member("customer", 6, code="Ab", name="First"),
            member("employee", 5, last_name="Seller"),
            member("product", 1, name="Tea", supplier_id=3),
            member("supplier", 3, name="Growers"),
        ]
    )
    before = load_sales_first(store, Extracts(spark, sales).orders)
    assert row_multiset(member_states(before), "state") == {(PLACEHOLDER,): 5}

    assert (
        main(
            [
                "load-orders",
                "master-data",
                "--source",
                master_data,
                "--target",
                store.root,
            ]
        )
        == 0
    )
    after = store.snapshot()
    assert after.slices(FACT_SALES) == before.slices(FACT_SALES)
    assert_rows(
        member_states(after).drop("member_key"),
        [
            ("customer", 6, "ab", COMPLETED, "First", 2),
            ("customer", 7, "ab", ADDED, "Later", 0),
            ("customer", None, "zz", PLACEHOLDER, None, 2),
            ("employee", 5, None, COMPLETED, "Seller", 2),
            ("product", 1, None, COMPLETED, "Tea", 2),
            ("product", 9, None, PLACEHOLDER, None, 1),
        ],
    )
    product_suppliers = after.read(DIM_PRODUCT).join(
        after.read(DIM_SUPPLIER), "supplier_key"
    )
    assert_rows(
        product_suppliers.select("product_name", "company_name"), [("Tea", "Growers")]
    )

    for part, source in (("sales", sales), ("master-data", master_data)):
        assert (
            main(["load-orders", part, "--source", source, "--target", store.root]) == 0
        )
    assert row_multiset(member_states(store.snapshot())) == row_multiset(
        member_states(after)
    )
    assert row_multiset(store.read(FACT_SALES)) == row_multiset(before.read(FACT_SALES))


def test_finding_referenced_keys_does_not_shuffle_or_materialize_order_lines(
    spark, extracts, store
):
    lines = [
        order_line(order, product) for order in range(100) for product in range(100)
    ]
    headers = [header(order, order, "2024-01-05") for order in range(100)]
    folder = extracts(
        order_header=headers,
        order_detail=[*lines, order_line(404, 404), order_line(None, 405)],
    )
    with rows_handled(spark) as metrics:
        warehouse = load_sales_first(store, Extracts(spark, folder).orders)
    assert row_multiset(member_states(warehouse), "state", "line_count") == {
        (PLACEHOLDER, 100): 100
    }
    assert (
        metrics["written"] < 1.1 * len(lines) and metrics["shuffled"] < len(lines) / 2
    )


def test_stored_order_lines_are_scanned_only_once_for_line_counts(
    spark, extracts, store
):
    lines = [
        order_line(order, product) for order in range(100) for product in range(100)
    ]
    headers = [
        header(order, order, "2024-01-05", customer_code="ab", employee_id=5)
        for order in range(100)
    ]
    orders = Extracts(spark, extracts(order_header=headers, order_detail=lines)).orders
    with rows_handled(spark) as load_metrics:
        load_sales_first(store, orders)
        warehouse = load_master_data(store, orders)
    with rows_handled(spark) as report_metrics:
        counts = row_multiset(member_states(warehouse), "dimension", "line_count")
    assert counts == {
        ("product", 100): 100,
        ("customer", len(lines)): 1,
        ("employee", len(lines)): 1,
    }
    assert load_metrics["read"] < 3.5 * len(lines) and report_metrics[
        "read"
    ] < 1.5 * len(lines)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_placeholders_are_created_once_with_null_duplicate_and_hot_keys(
    spark, extracts, store, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    headers = [
        header(1, 1, None, customer_code="AB ", employee_id=7),
        header(2, 2, None, customer_code="ab"),
        header(3, 3, None),
    ]
    lines = [order_line(1, 7), order_line(2, None), order_line(404, 8)] * 50 + [
        order_line(3, 9),
        order_line(None, 10),
    ]
    orders = Extracts(
        session, extracts(order_header=headers * 2, order_detail=lines)
    ).orders
    first, second = (
        load_sales_first(TableStore(session, store.root), orders) for _ in range(2)
    )
    assert_rows(
        member_states(second).select("dimension", "source_id", "code", "line_count"),
        [
            ("customer", None, "ab", 100),
            ("employee", 7, None, 50),
            ("product", 7, None, 50),
            ("product", 9, None, 1),
        ],
    )
    assert second.slices(DIM_PRODUCT) == first.slices(DIM_PRODUCT)


def test_load_without_order_lines_creates_empty_tables(spark, empty, store):
    warehouse = load_sales_first(store, Extracts(spark, empty).orders)
    assert warehouse.table_names() == [
        "dim_customer",
        "dim_date",
        "dim_employee",
        "dim_product",
        "fact_sales",
    ]
    assert_rows(member_states(warehouse), [])


def test_foreign_key_validation_skips_stored_rows_in_valid_key_range(spark, store):
    tills = Table("dim_till", "till_key bigint")
    sales = Table("fact_till", "till_key bigint")
    store.replace(
        tills,
        spark.range(1, 11)
        .union(spark.range(KEYS_PER_SYSTEM, KEYS_PER_SYSTEM + 10))
        .toDF("till_key"),
    )
    fact_df = store.replace(
        sales, spark.range(10_000).selectExpr("nullif(id % 11, 0) AS till_key")
    )
    with rows_handled(spark) as metrics:
        validate_foreign_keys(store.snapshot(), fact_df, tills)
    assert metrics["read"] == 20

    fact_df = store.replace(sales, fact_df.union(spark.range(11, 12)).coalesce(1))
    with pytest.raises(LoadRefused, match="till_key 11 of 1 rows names 0"):
        validate_foreign_keys(store.snapshot(), fact_df, tills)


@pytest.mark.parametrize(
    ("members", "held", "fault"),
    [
        ([1, 2, 3], [1, 3, None], None),
        ([1, 3], [1, 3], None),
        ([1, 2, 2, 3], [1, 3], None),
        ([], [None], None),
        ([1, 2, None], [2, None], None),
        ([1, 2, 3, 3], [3], "till_key 3 of 1 rows names 2"),
        ([1, 3, 4], [1, 2, 3], "till_key 2 of 1 rows names 0"),
        ([1, 1, 3], [1, 3], "till_key 1 of 1 rows names 2"),
        ([], [5, 5], "till_key 5 of 2 rows names 0"),
    ],
)
def test_foreign_keys_must_match_exactly_one_dimension_row(
    spark, store, members, held, fault
):
    tills = Table("dim_till", "till_key bigint")
    store.replace(tills, spark.createDataFrame([(key,) for key in members], tills.ddl))
    fact_df = spark.createDataFrame([(key,) for key in held], tills.ddl)
    if fault:
        with pytest.raises(LoadRefused, match=fault):
            validate_foreign_keys(store.snapshot(), fact_df, tills)
    else:
        validate_foreign_keys(store.snapshot(), fact_df, tills)
