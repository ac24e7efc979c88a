"""Test that incremental loads match a full rebuild regardless of how rows are batched."""

import pytest
from pyspark.sql import functions as F

from starloom.incremental.deliveries import claim_delivery
from starloom.incremental.orders import (
    load_orders_incrementally,
    upsert_headers,
    compute_order_deltas,
    read_current_orders,
    update_current_orders,
)
from starloom.incremental.rentals import (
    merge_payments,
    read_merged_amounts,
    read_rental_fact,
    update_rental_fact,
)
from starloom.incremental.sales import (
    RUNNING_SALES,
    apply_delivery,
    read_sales_mart,
    update_sales_mart,
)
from starloom.marts.sales import sales_mart_fraction_discount
from starloom.sources.extracts import Extracts
from tests.support.awkward import edge_case_tables
from tests.support.compare import assert_rows, row_multiset
from tests.support.extracts import (
    parse_timestamp,
    header,
    order_line,
    member,
    parse_decimal,
    payment,
)


def _split_into_three_batches(df) -> list:
    """Split rows round-robin by file position, so duplicates span batches and versions arrive out of order."""
    return [
        df.where(F.col("_metadata.row_index") % 3 == batch_index)
        for batch_index in range(3)
    ]


def test_current_orders_are_independent_of_batching(spark, awkward, store):
    for batch_df in _split_into_three_batches(
        Extracts(spark, awkward).orders["order_header"]
    ):
        load_orders_incrementally(store, batch_df)
    assert row_multiset(read_current_orders(store.snapshot())) == row_multiset(
        update_current_orders(spark, awkward)
    )


def test_resumed_load_processes_only_years_with_new_rows(spark, extracts, store):
    def load_orders(*years_and_orders: tuple) -> list[int]:
        rows = [
            header(order, order, None, loaded_at=f"{year}-12-31 23:59")
            for year, order in years_and_orders
        ]
        return load_orders_incrementally(
            store, Extracts(spark, extracts(order_header=rows)).file("order_header")
        )

    assert load_orders((2021, 1), (2022, 2)) == [2021, 2022]
    assert load_orders((2021, 1), (2021, 3), (2022, 2), (2023, 4)) == [2021, 2023]
    assert_rows(
        read_current_orders(store.snapshot()).select("order_id"),
        [(1,), (2,), (3,), (4,)],
    )


@pytest.mark.parametrize("job", [update_sales_mart, update_rental_fact])
def test_incremental_rerun_matches_full_rebuild_and_is_idempotent(
    spark, awkward, extracts, store, job
):
    tables = edge_case_tables(seed=1)
    partial_tables = {
        name: tables[name][::2]
        for name in ("order_header", "order_detail", "rental", "payment")
    }
    job(spark, extracts(**tables | partial_tables), store.root)
    updated_df = job(spark, awkward, store.root)
    history_columns = "amount_before", "merged_payments"
    assert row_multiset(updated_df.drop(*history_columns)) == row_multiset(
        job(spark, awkward).drop(*history_columns)
    )
    assert row_multiset(job(spark, awkward, store.root)) == row_multiset(updated_df)


def test_each_delivery_is_claimed_once_in_any_order(store):
    with store.draft() as txn:
        assert [
            number
            for number in (3, 1, 3, 5, 2, 1, 4, 2, 0)
            if claim_delivery(txn, "feed", number)
        ] == [3, 1, 5, 2, 4, 0]
    assert store.snapshot().marks == {"deliveries/feed": [[0, 5]]}


def test_order_deltas_include_only_new_orders_and_newer_versions_that_change_group(
    spark, extracts, store
):
    def build_headers(*versions: tuple):
        rows = [
            header(doc_id, order_id, None, employee_id=employee_id)
            for doc_id, order_id, employee_id in versions
        ]
        return Extracts(spark, extracts(order_header=rows)).file("order_header")

    with store.draft() as txn:
        upsert_headers(
            txn, build_headers((10, 1, 7), (20, 2, 7), (30, 3, None), (40, 4, 7))
        )
    deltas = compute_order_deltas(
        txn,
        build_headers((11, 1, None), (19, 2, 8), (31, 3, None), (50, 5, 8)),
        "employee_id",
    )
    assert_rows(deltas, [(1, 7, -1), (1, None, 1), (5, 8, 1)])


def test_incremental_sales_mart_matches_full_rebuild(spark, awkward, store):
    orders = Extracts(spark, awkward).orders
    for number, *delivery in zip(
        (3, 1, 2),
        _split_into_three_batches(orders["order_header"]),
        _split_into_three_batches(orders["order_detail"]),
    ):
        assert apply_delivery(store, number, *delivery, orders["product"])
        assert not apply_delivery(store, number, *delivery, orders["product"])
    mart_df = read_sales_mart(store.snapshot())
    assert row_multiset(mart_df) == row_multiset(
        sales_mart_fraction_discount(spark, awkward), *mart_df.columns
    )


def test_order_correction_moves_lines_without_rewriting_other_partitions(
    spark, extracts, store
):
    def load_delivery(number: int, headers: list, lines: list) -> dict:
        folder = extracts(
            order_master=[member("product", 1)],
            order_header=headers,
            order_detail=lines,
        )
        orders = Extracts(spark, folder).orders
        apply_delivery(
            store,
            number,
            orders["order_header"],
            orders["order_detail"],
            orders["product"],
        )
        return store.snapshot().slices(RUNNING_SALES)

    before = load_delivery(
        1,
        [header(1, 1, "2024-01-09"), header(2, 2, "2024-02-09")],
        [order_line(1, 1), order_line(2, 1), order_line(3, 1)],
    )
    after = load_delivery(
        2,
        [header(3, 2, "2024-03-09"), header(4, 3, "2024-03-01")],
        [order_line(2, 1, "0.50")],
    )
    assert_rows(
        store.read(RUNNING_SALES).select("month", "total_revenue"),
        [(1, 10), (3, parse_decimal("20.50"))],
    )
    assert after.keys() == {"202401", "202403"} and after["202401"] == before["202401"]


def test_payments_are_deduplicated_and_matched_to_late_arriving_rentals(
    spark, extracts, store
):
    def load_delivery(rentals: list, payments: list):
        tables = Extracts(spark, extracts(rental=rentals, payment=payments)).rental
        merge_payments(store, tables["payment"], tables["rental"])
        return read_rental_fact(store.snapshot())

    fee = payment(1, "2.50", rental_id=7)
    assert_rows(load_delivery([], [fee, fee]), [])
    assert_rows(
        load_delivery(
            [{"rental_id": 7, "rental_date": parse_timestamp("2024-01-09")}], [fee]
        ),
        [(7, 20240109, None, 1, 2.5)],
    )
    refunded_df = load_delivery(
        [], [fee, payment(2, "-1.00", rental_id=7), payment(3, None, rental_id=7)]
    )
    assert_rows(refunded_df, [(7, 20240109, None, 3, 1.5)])
    assert_rows(read_merged_amounts(store.snapshot()), [(7, 2.5, 1.5, 2)])
