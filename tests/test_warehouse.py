from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_DATE
from starloom.runtime.errors import LoadRefused
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL, SYSTEMS
from starloom.stars.load import star_schema_load
from starloom.warehouse import dimensions, tables
from starloom.warehouse.calendar import (
    append_missing_dates,
    write_and_collect_date_keys,
)
from starloom.warehouse.history import employee_history_versions
from starloom.warehouse.identity import resolve_identities
from starloom.warehouse.integrity import key_integrity_report
from starloom.warehouse.loads import LOAD_REPORT, load_extracts, load_warehouse
from starloom.warehouse.trial import payroll_trial_load
from starloom.warehouse.writer import loading
from tests.support.compare import assert_rows, row_multiset, collect_rows
from tests.support.extracts import header, order_line, member, parse_decimal, period
from tests.support.work import rows_handled


def _table_contents(store) -> dict:
    return {
        name: row_multiset(df.drop("load_no"))
        for name, df in store.snapshot().read_all().items()
    }


def test_load_is_idempotent(spark, awkward, store):
    load_extracts(Extracts(spark, awkward), store, *SYSTEMS.values())
    initial_contents = _table_contents(store)
    load_extracts(Extracts(spark, awkward), store, *SYSTEMS.values())
    assert _table_contents(store) == initial_contents
    for dimension in tables.DIMENSIONS:
        keys = [row[0] for row in initial_contents[dimension.name].elements()]
        assert len(set(keys)) == len(keys) > 0


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_load_reports_row_counts_per_table(spark, request, store, data):
    warehouse = load_extracts(
        Extracts(spark, request.getfixturevalue(data)), store, PAYROLL
    )
    expected = [
        (1, table.name, PAYROLL.label, warehouse.read(table).count())
        for table in tables.TABLES_BY_SYSTEM[PAYROLL]
    ]
    assert_rows(warehouse.read(LOAD_REPORT), expected)


@pytest.mark.parametrize(
    ("periods", "days"),
    [
        ([(20240105, None), (20240107, 20240105)] * 2, [20240105, 20240107]),
        ([(None, None)], []),
        ([], []),
    ],
    ids=["repeated", "null", "empty"],
)
def test_date_keys_are_collected_without_rereading_output(spark, periods, days):
    periods_df = spark.createDataFrame(periods, "first_key int, last_key int")
    date_keys_df = write_and_collect_date_keys(
        periods_df, lambda df: materialize(df, "periods"), "first_key", "last_key"
    )
    assert date_keys_df.inputFiles() == []
    assert_rows(date_keys_df, [(date_key,) for date_key in days])


def test_failed_load_leaves_warehouse_unchanged_and_can_be_retried(
    spark, extracts, store
):
    def build_order_tables(product_id: int) -> dict:
        order_rows = {
            "order_header": [header(1, 1, "2024-01-05")],
            "order_detail": [order_line(1, product_id)],
        }
        source = Extracts(
            spark, extracts(order_master=[member("product", product_id)], **order_rows)
        ).orders
        return {name: source[name] for name in ORDERS.table_names}

    load_warehouse(store, {ORDERS: build_order_tables(1)})
    initial_contents = _table_contents(store)
    failing_source = build_order_tables(2)
    failing_source["order_detail"] = failing_source["order_detail"].withColumn(
        "quantity", F.raise_error("lost connection").cast("int")
    )
    with pytest.raises(Exception, match="lost connection"):
        load_warehouse(store, {ORDERS: failing_source})
    assert _table_contents(store) == initial_contents

    load_warehouse(store, {ORDERS: build_order_tables(2)})
    sales_df = store.read(tables.FACT_SALES).join(
        store.read(tables.DIM_PRODUCT), "product_key"
    )
    assert_rows(sales_df.select("source_id"), [(2,)])


def test_surrogate_keys_are_stable_and_never_reused(spark, extracts, store):
    def load_films(*ids: int) -> dict[int, int]:
        rental_source = Extracts(
            spark, extracts(film=[{"film_id": film_id} for film_id in ids])
        ).rental
        with loading(store) as load:
            return dict(
                collect_rows(
                    dimensions.load_films(load, rental_source),
                    "source_id",
                    "product_key",
                )
            )

    assert load_films(30, 10, 20) == {10: 1, 20: 2, 30: 3}
    assert load_films(20, 5) == {20: 2, 5: 4}
    assert load_films() == {}
    assert load_films(1) == {1: 5}


def _load_companies(store, extract_dir: str):
    with loading(store) as load:
        return dimensions.load_companies(
            load, Extracts(store.spark, extract_dir).orders
        )


def _places(companies_df):
    return companies_df.select("source_id", F.col("customer_key") - ORDERS.first_key)


@pytest.mark.parametrize(
    ("new_ids", "passes"),
    [([], 3), ([-5, 5000], 4)],
    ids=["same members", "new members"],
)
def test_reload_looks_up_surrogate_keys_only_once(
    spark, extracts, store, new_ids, passes
):
    ids = [*range(1000), *new_ids]
    _load_companies(
        store,
        extracts(
            order_master=[member("customer", source_id) for source_id in range(1000)]
        ),
    )
    with rows_handled(spark) as row_counts:
        stored_df = _load_companies(
            store,
            extracts(order_master=[member("customer", source_id) for source_id in ids]),
        )
    assert row_counts["read"] <= passes * len(ids)
    assert_rows(
        _places(stored_df),
        [(source_id, key_offset) for key_offset, source_id in enumerate(ids)],
    )


def test_reload_with_null_and_duplicate_source_ids(extracts, store):
    def load_and_get_key_offsets(*ids: int | None):
        return _places(
            _load_companies(
                store,
                extracts(
                    order_master=[member("customer", source_id) for source_id in ids]
                ),
            )
        )

    assert_rows(load_and_get_key_offsets(), [])
    assert_rows(load_and_get_key_offsets(None, 7, 7), [(None, 0), (7, 1), (7, 2)])
    assert_rows(
        load_and_get_key_offsets(None, 7, 3, 3),
        [(7, 1), (7, 2), (None, 3), (3, 4), (3, 5)],
    )
    assert_rows(load_and_get_key_offsets(3, 3), [(3, 4), (3, 5)] * 2)


@pytest.mark.parametrize(("retired_below", "place"), [(1, 2), (9, 9)])
def test_legacy_warehouse_does_not_reuse_existing_or_retired_keys(
    extracts, empty, store, retired_below, place
):
    _load_companies(
        store, extracts(order_master=[member("customer", 1), member("customer", 2)])
    )
    with store.draft() as txn:
        txn.marks = {
            "load_no": 1,
            "next_key/dim_customer/ORDERS": ORDERS.first_key + retired_below,
        }
    _load_companies(store, empty)
    assert_rows(
        _places(_load_companies(store, extracts(order_master=[member("customer", 3)]))),
        [(3, place)],
    )


def test_reloading_source_system_preserves_files_of_other_systems(
    spark, extracts, empty, store
):
    extract_dir = extracts(
        order_master=[member("employee", 1)], employee=[{"emp_no": 1}]
    )
    with loading(store) as load:
        dimensions.load_sales_employees(load, Extracts(spark, extract_dir).orders)
        payroll_files = dimensions.load_payroll_employees(
            load, Extracts(spark, extract_dir).payroll
        ).inputFiles()
    with loading(store) as load:
        dimensions.load_sales_employees(load, Extracts(spark, empty).orders)

    employees_df = store.read(tables.DIM_EMPLOYEE)
    assert_rows(
        employees_df.select("source_system", "employee_key", "load_no"),
        [("PAYROLL", PAYROLL.first_key, 1)],
    )
    assert set(payroll_files) <= set(employees_df.inputFiles())


def test_adding_customers_assigns_next_keys_and_preserves_existing_rows(
    spark, extracts, store
):
    for ids, name in (([7], "early"), ([9, 7, 3], "late"), ([9, 7, 3], "again")):
        customers = [
            member("customer", customer_id, first_name=name) for customer_id in ids
        ]
        with loading(store) as load:
            dimensions.add_shop_customers(
                load,
                Extracts(spark, extracts(shop_master=customers)).rental["customer"],
            )
    stored_df = store.read(tables.DIM_CUSTOMER).select(
        "source_id", "customer_key", "first_name", "load_no"
    )
    assert_rows(stored_df, [(7, 1, "early", 1), (3, 2, "late", 2), (9, 3, "late", 2)])


def test_multiple_inserts_in_one_load_are_all_committed(spark, extracts, store):
    customers_df = Extracts(
        spark, extracts(shop_master=[member("customer", 1), member("customer", 2)])
    ).rental["customer"]
    with loading(store) as load:
        dimensions.add_shop_customers(load, customers_df.where("id = 2"))
        dimensions.add_shop_customers(load, customers_df)
    assert_rows(
        store.read(tables.DIM_CUSTOMER).select("source_id", "customer_key"),
        [(2, 1), (1, 2)],
    )


@pytest.mark.parametrize("job", [payroll_trial_load, star_schema_load])
def test_other_loads_cannot_overwrite_warehouse(spark, empty, store, job):
    with loading(store) as load:
        dimensions.load_departments(load, Extracts(spark, empty).payroll)
    with pytest.raises(LoadRefused, match="holds the warehouse"):
        job(spark, empty, store.root)


def test_manager_key_resolves_only_for_known_managers(spark, extracts, store):
    employees = [
        member("employee", 1, reports_to=2),
        member("employee", 2, reports_to=404),
        member("employee", 3),
    ]
    with loading(store) as load:
        stored_df = dimensions.load_sales_employees(
            load, Extracts(spark, extracts(order_master=employees)).orders
        )
    assert_rows(
        stored_df.select("source_id", "manager_key"),
        [(1, ORDERS.first_key + 1), (2, None), (3, None)],
    )


def test_date_dimension_is_append_only(spark, store):
    for system, date_keys in (
        (ORDERS, [20230101, None]),
        (RENTAL, [20230101, 20221231, 20221231]),
    ):
        with store.draft() as txn:
            append_missing_dates(
                txn,
                {
                    system: spark.createDataFrame(
                        [(date_key,) for date_key in date_keys], "date_key int"
                    )
                },
            )
    assert_rows(
        store.read(tables.DIM_DATE),
        [
            (
                20230101,
                date(2023, 1, 1),
                2023,
                1,
                1,
                1,
                "Sunday",
                "January",
                1,
                1,
                "ORDERS",
            ),
            (
                20221231,
                date(2022, 12, 31),
                2022,
                4,
                12,
                31,
                "Saturday",
                "December",
                52,
                1,
                "RENTAL",
            ),
        ],
    )


def test_key_integrity_report_finds_orphaned_and_ambiguous_keys(spark, store):
    constant_columns = [
        "'ORDERS' AS source_system",
        "1 AS source_id",
        "1 AS load_no",
        "1 AS order_id",
    ]
    for table, keys in (
        (tables.DIM_PRODUCT, [1, 2, 2, 3]),
        (tables.FACT_SALES, [1, 2, 404, 404, None, None, None]),
    ):
        store.replace(
            table,
            spark.createDataFrame(
                [(key,) for key in keys], "product_key int"
            ).selectExpr("*", *constant_columns),
        )
    report_df = key_integrity_report(store.snapshot()).where(
        "table_name = 'fact_sales' AND key_column = 'product_key'"
    )
    assert_rows(report_df.drop("table_name", "key_column"), [(3, 2, 1, 2)])


def test_trial_load_drops_periods_of_employees_beyond_limit(spark, extracts):
    salaries = [period("salary", emp_no, "2020-01-01", None) for emp_no in (3, 3, 1)]
    extract_dir = extracts(
        employee=[{"emp_no": emp_no} for emp_no in (3, 2, 1)], employee_period=salaries
    )
    counts = {
        name: row_counts
        for name, *row_counts in payroll_trial_load(
            spark, extract_dir, limit=2
        ).collect()
    }
    assert (counts["employee"], counts["salary"], counts["title"]) == (
        [3, 2, 2],
        [3, 2, 1],
        [0, 0, 0],
    )


def test_salary_resumes_after_overlap_and_identical_adjacent_versions_merge(
    spark, extracts
):
    periods = [
        period("salary", 1, "2020-01-01", "2021-01-01", amount=parse_decimal("100")),
        period("salary", 1, "2020-03-01", "2020-04-01", amount=parse_decimal("50")),
        period("salary", 1, "2021-01-01", "2021-06-01", amount=parse_decimal("100")),
        period("title", 1, "2022-01-01", None, title="Clerk"),
    ]
    versions_df = employee_history_versions(
        spark, extracts(employee=[{"emp_no": 1}], employee_period=periods)
    )
    assert_rows(
        versions_df.select("valid_from", "valid_to", "amount", "title", "is_current"),
        [
            (date(2020, 1, 1), date(2020, 3, 1), 100, None, 0),
            (date(2020, 3, 1), date(2020, 4, 1), 50, None, 0),
            (date(2020, 4, 1), date(2021, 6, 1), 100, None, 0),
            (date(2022, 1, 1), OPEN_END_DATE, None, "Clerk", 1),
        ],
    )


def test_identities_resolve_transitively_by_email_and_phone(spark):
    # The contact details are synthetic test data.
    records = [
        ("RENTAL", 9, "a@mail.example", None),
        ("RENTAL", 8, "a@mail.example", "5550100"),
        ("RENTAL", 7, "b@mail.example", "5550100"),
        ("RENTAL", 6, "b@mail.example", "5550101"),
        ("ORDERS", 1, None, "5550101"),
        ("ORDERS", 6, None, "5550102"),
        ("ORDERS", 7, None, "5550102"),
        ("RENTAL", 1, None, None),
    ]
    contacts_df = spark.createDataFrame(
        records, "source_system string, customer_id bigint, email string, phone string"
    )
    expected_masters = (
        [("RENTAL", 6, 5)] * 5 + [("ORDERS", 6, 2)] * 2 + [("RENTAL", 1, 1)]
    )
    assert_rows(
        resolve_identities(contacts_df).select(
            "source_system", "customer_id", "master_source", "master_id", "group_size"
        ),
        [(*record[:2], *master) for record, master in zip(records, expected_masters)],
    )


@pytest.mark.parametrize(
    ("system", "rows", "fact", "day"),
    [
        (RENTAL, "rental", tables.FACT_RENTAL, "rental_date_key"),
        (ORDERS, "order_detail", tables.FACT_SALES, "order_date_key"),
    ],
    ids=["rentals", "sales"],
)
def test_date_filter_skips_most_fact_rows_with_unsorted_input(
    spark, sample, store, system, rows, fact, day
):
    source = dict(Extracts(spark, sample).source(system))
    replicated_df = source[rows].withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(200_000 // source[rows].count())))
    )
    source[rows] = (
        replicated_df.coalesce(1)
        .sortWithinPartitions(F.xxhash64(*replicated_df.columns))
        .drop("copy")
    )
    fact_df = load_warehouse(store, {system: source}).read(fact)
    (median_date_key,) = fact_df.agg(F.percentile_approx(day, 0.5)).first()
    with rows_handled(spark) as row_counts:
        assert fact_df.where(F.col(day) == median_date_key).count() > 0
    assert row_counts["read"] < fact_df.count() / 4
