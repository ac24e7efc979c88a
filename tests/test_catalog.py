"""Test that catalog views expose published data without copying it and update only after a fully successful refresh."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import serving
from starloom.sources.catalog import publish_views
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL
from starloom.sources.table import Table
from starloom.warehouse.loads import load_extracts
from starloom.warehouse.tables import DIM_CUSTOMER, FACT_SALARY
from tests.support.compare import assert_rows
from tests.support.extracts import header, order_line, member, period
from tests.support.work import bytes_to_driver


def test_views_expose_current_partitions_with_declared_schema_without_copying(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "a store"))
    partitioned_table = Table("sliced", "id bigint, month int", slice_by="month")
    empty_table = Table("empty", "amount decimal(9,2)")
    with store.draft() as draft:
        draft.replace(
            partitioned_table, spark.range(4).withColumn("month", F.col("id") % 2)
        )
        draft.replace_slices(
            partitioned_table, ["1"], spark.sql("SELECT 9 AS id, 1 AS month")
        )
        draft.clear(empty_table)

    for _ in range(2):
        assert publish_views(draft, "in_place") == ["in_place.empty", "in_place.sliced"]
    reader_session = spark.newSession()
    assert_rows(
        reader_session.sql("SELECT * FROM in_place.sliced"), [(0, 0), (2, 0), (9, 1)]
    )
    assert set(reader_session.table("in_place.sliced").inputFiles()) == set(
        store.read(partitioned_table).inputFiles()
    )
    assert reader_session.table("in_place.empty").dtypes == [("amount", "decimal(9,2)")]


def test_views_update_only_after_successful_refresh(
    spark, extracts, store, monkeypatch
):
    def refresh(quantity: int) -> None:
        sales = {
            "order_header": [header(1, 1, "2024-01-05")],
            "order_detail": [order_line(1, 1, quantity=quantity)],
        }
        orders = Extracts(
            spark, extracts(order_master=[member("product", 1)], **sales)
        ).orders
        serving.refresh_and_publish(store, {ORDERS: orders}, "served")

    def query_views():
        return spark.sql(
            "SELECT quantity, total_units_sold FROM served.fact_sales, served.sales_monthly"
        )

    refresh(1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(serving, "refresh_marts", lambda *_: 1 / 0)
        refresh(2)
    assert_rows(query_views(), [(1, 1)])
    refresh(3)
    assert_rows(query_views(), [(3, 3)])


def test_dimensions_above_broadcast_threshold_are_not_broadcast(spark, extracts, store):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    ids = range(150_000)
    data_dir = extracts(
        shop_master=[
            member("address", address_id, phone=str(address_id)) for address_id in ids
        ]
        + [
            member(collection, 1, address_id=7)
            for collection in ("store", "staff", "customer")
        ],
        employee=[{"emp_no": emp_no} for emp_no in ids],
        employee_period=[
            period("salary", emp_no, "2024-01-01", None) for emp_no in ids
        ],
    )
    session_store = TableStore(session, store.root)
    assert (
        bytes_to_driver(
            spark,
            lambda: load_extracts(
                Extracts(session, data_dir), session_store, RENTAL, PAYROLL
            ),
        )
        < 2**20
    )
    assert_rows(
        session_store.read(DIM_CUSTOMER).select("address_key", "phone"), [(8, "7")]
    )
    assert session_store.read(FACT_SALARY).count() == len(ids)
