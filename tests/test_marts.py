from datetime import date

import pytest

from starloom.functions.money import Discount
from starloom.marts.audits import finance_mart_fanout_audit
from starloom.marts.finance import finance_mart_from_extracts
from starloom.marts.refresh import refresh_marts
from starloom.marts.sales import sales_mart_from_extracts
from starloom.marts.stock import (
    FIRST_DAY,
    LAST_DAY,
    STORE_STOCK,
    build_daily_stock,
    store_stock_daily_snapshot,
)
from starloom.marts.tables import (
    FINANCE_MONTHLY,
    SALES_MONTHLY,
    SURROGATE_KEYS,
    get_finance_table,
    get_sales_table,
)
from starloom.reports.dashboards import publish_dashboards
from starloom.runtime.errors import NotFound
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import ORDERS, SYSTEMS
from starloom.warehouse.loads import load_extracts
from tests.support.compare import assert_rows, row_multiset
from tests.support.extracts import (
    parse_timestamp,
    header,
    order_line,
    member,
    parse_decimal,
    period,
)
from tests.support.work import rows_handled


@pytest.fixture(scope="module")
def warehouse(spark, awkward):
    store = TableStore(spark)
    load_extracts(Extracts(spark, awkward), store, *SYSTEMS.values())
    return store


@pytest.fixture
def small_business(extracts):
    """Create extracts with an order redated to February and two salaries on the same day.

    The order has two valid lines and one that references an unknown product.
    """
    pay_dates = ["2024-02-01", "2024-02-01", "2024-03-01"]
    return extracts(
        order_master=[member("product", 1)],
        order_header=[header(1, 1, "2024-01-31"), header(2, 1, "2024-02-01")],
        order_detail=[
            order_line(1, 1, "10.00", 3, "0.25"),
            order_line(1, 1, "0.01", 1, "0.5"),
            order_line(1, 404, "1.00"),
            order_line(2, 1),
        ],
        employee=[{"emp_no": 1}],
        employee_period=[
            period("salary", 1, day, None, amount=parse_decimal("6"))
            for day in pay_dates
        ],
    )


@pytest.mark.parametrize(
    ("discount", "revenue", "given"),
    [
        (Discount.FRACTION, "22.51", "7.51"),
        (Discount.AMOUNT, "29.26", "0.75"),
        (Discount.IGNORED, "30.01", "0.75"),
    ],
)
def test_sales_mart_matches_worked_example(
    spark, small_business, discount, revenue, given
):
    mart_df = sales_mart_from_extracts(spark, small_business, None, discount)
    assert_rows(
        mart_df,
        [
            (
                1,
                None,
                2024,
                2,
                "February",
                parse_decimal(revenue),
                4,
                parse_decimal("5.01"),
                parse_decimal(given),
            )
        ],
    )


def test_finance_mart_matches_worked_example(spark, small_business):
    mart_df = finance_mart_from_extracts(spark, small_business, None, Discount.FRACTION)
    assert_rows(
        mart_df,
        [
            (2024, 2, "February", parse_decimal("23.51"), 12, parse_decimal("11.51")),
            (2024, 3, "March", 0, 6, -6),
        ],
    )


def test_legacy_date_join_fanout_inflates_revenue_and_payroll(spark, small_business):
    february = (
        finance_mart_fanout_audit(spark, small_business).where("month = 2").first()
    )
    assert february.legacy_revenue == 2 * february.total_revenue
    assert february.legacy_payroll == 3 * february.total_payroll


@pytest.mark.parametrize("discount", Discount)
def test_warehouse_marts_match_marts_built_from_extracts(
    spark, awkward, warehouse, discount
):
    refresh_marts(warehouse, discount)
    builders = {
        get_sales_table(discount): sales_mart_from_extracts,
        get_finance_table(discount): finance_mart_from_extracts,
    }
    for table, build_mart in builders.items():
        stored_df = warehouse.read(table)
        assert row_multiset(stored_df.drop(*SURROGATE_KEYS)) == row_multiset(
            build_mart(spark, awkward, None, discount)
        )
        assert set(row_multiset(stored_df, table.key).values()) == {1}


def test_refresh_reports_loaded_and_removed_row_counts(warehouse):
    first, second = (refresh_marts(warehouse, Discount.FRACTION) for _ in range(2))
    row_counts = [
        warehouse.read(table).count() for table in (SALES_MONTHLY, FINANCE_MONTHLY)
    ]
    assert (
        [mart.rows_loaded for mart in first]
        == [mart.rows_removed for mart in second]
        == row_counts
    )
    assert [mart.rows_loaded for mart in second] == row_counts


def test_marts_and_surrogate_keys_are_independent_of_shuffle_partitions(
    spark, warehouse
):
    def refresh_and_read(num_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        refreshed = refresh_marts(
            TableStore(session, warehouse.root), Discount.FRACTION
        )
        return [row_multiset(warehouse.read(mart.table)) for mart in refreshed]

    assert refresh_and_read(4) == refresh_and_read(8)


def test_refresh_scans_sales_once(spark, extracts, store):
    sales = {
        "order_header": [header(1, 1, "2024-01-05")],
        "order_detail": [order_line(1, 1)] * 5000,
    }
    load_extracts(
        Extracts(spark, extracts(order_master=[member("product", 1)], **sales)),
        store,
        ORDERS,
    )
    with rows_handled(spark) as row_counts:
        refresh_marts(store, Discount.FRACTION)
    assert 5000 <= row_counts["read"] < 5100


def test_calendar_mart_scans_employee_periods_once(spark, extracts):
    periods = [
        period(name, 1, "2024-01-01", None)
        for name in ("salary", "title", "dept_emp", "dept_manager")
    ] * 1000
    folder = extracts(employee=[{"emp_no": 1}], employee_period=periods)
    with rows_handled(spark) as row_counts:
        finance_mart_from_extracts(spark, folder, None, Discount.IGNORED)
    assert 4000 <= row_counts["read"] < 4100


def test_dashboards_use_same_discount_mode_as_marts(spark, awkward, warehouse):
    refresh_marts(warehouse, Discount.AMOUNT)
    source = Extracts(spark, awkward)
    measures = publish_dashboards(warehouse, source.file("run_log"), source.rules())
    revenue_by_year = measures.where(
        "measure = 'revenue' AND period RLIKE '^[0-9]{4}$'"
    ).groupBy("period")
    yearly_totals = (
        revenue_by_year.pivot("dimension", ["company", "employee_title"])
        .sum("value")
        .fillna(0)
        .collect()
    )
    assert any(row.company for row in yearly_totals)
    assert all(abs(row.company - row.employee_title) <= 0.06 for row in yearly_totals)


def test_refresh_raises_when_warehouse_is_missing(store):
    with pytest.raises(NotFound, match="fact_sales"):
        refresh_marts(store, Discount.FRACTION)


def test_stock_snapshot_counts_each_item_once_and_overwrites_only_its_date_range(
    spark, extracts, store
):
    def run_snapshot(first_day: int, last_day: int, *rental_periods: tuple):
        folder = extracts(
            shop_master=[member("store", 1)],
            film=[{"film_id": 1, "rental_duration": 2}],
            inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
            rental=[
                {
                    "rental_id": rental_id,
                    "inventory_id": 1,
                    "rental_date": parse_timestamp(start),
                    "return_date": parse_timestamp(end),
                }
                for rental_id, (start, end) in enumerate(rental_periods)
            ],
        )
        store_stock_daily_snapshot(
            spark, folder, store.root, date(2024, 3, first_day), date(2024, 3, last_day)
        )
        return [
            row[3:] for row in sorted(row_multiset(store.read(STORE_STOCK)).elements())
        ]

    daily_stock = run_snapshot(
        1,
        4,
        ("2024-02-28", "2024-03-03"),
        ("2024-03-02 23:00", None),
        ("2024-03-02", "2024-03-01"),
    )
    assert daily_stock == [(0, 0, 1, 0), (1, 0, 1, 1), (0, 1, 1, 0), (0, 0, 1, 0)]
    assert run_snapshot(2, 3) == [
        daily_stock[0],
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        daily_stock[3],
    ]


def test_daily_stock_fills_inactive_days_without_shuffling_them(spark, extracts):
    folder = extracts(
        shop_master=[member("store", store_id) for store_id in range(5)],
        inventory=[{"inventory_id": 1, "store_id": 1}],
        rental=[
            {
                "rental_id": 1,
                "inventory_id": 1,
                "rental_date": parse_timestamp("2024-12-22"),
            }
        ],
    )
    with rows_handled(spark) as row_counts:
        daily_stock = row_multiset(
            build_daily_stock(Extracts(spark, folder).rental, FIRST_DAY, LAST_DAY).drop(
                "store_id", "date_key"
            )
        )
    assert daily_stock == {
        (0, 0, 0, 0, 0): 4 * 1096,
        (1, 0, 0, 0, 0): 1086,
        (1, 1, 0, 1, 0): 1,
        (1, 0, 0, 1, 0): 9,
    }
    assert row_counts["shuffled"] < 100
