"""Test copying sources to the landing zone. The corrupt bytes and schema-mismatched documents are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from starloom.landing.copy import (
    copy_system,
    copy_tables,
    extract_databases,
    rental_source_copy,
)
from starloom.landing.verification import reconcile_copy, source_copy_verification
from starloom.runtime.errors import NotFound
from starloom.sources.documents import CopiedSystem, open_document_store
from starloom.sources.extracts import Extracts
from starloom.sources.live import CatalogDatabase, JdbcDatabase
from starloom.sources.systems import PAYROLL, RENTAL
from tests.support.compare import assert_rows, row_multiset
from tests.support.extracts import order_line, member, payment
from tests.support.work import rows_handled


@pytest.fixture
def documents(spark, tmp_path):
    return open_document_store(spark, str(tmp_path), "shop")


def _stored_json(store, name: str) -> list[dict]:
    snapshot = store.snapshot()
    folders = snapshot.slices(snapshot.table(name)).values()
    files = [
        file for folder in folders for file in Path(store.root, folder).glob("*.json")
    ]
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("keep_time_of_day", "time"),
    [(True, "02:30:00.000001"), (False, "00:00:00.000000")],
)
def test_values_are_converted_to_json_types(spark, documents, keep_time_of_day, time):
    df = spark.sql(
        """SELECT 19.90 AS `price.net`, X'FF6F6B' AS photo, DATE '9999-01-01' AS day, string(NULL) AS note,
        TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS seen"""
    )
    copy_tables({"../Order Details": df}, documents, keep_time_of_day)
    timestamps = {"day": "9999-01-01T00:00:00.000000", "seen": f"2024-03-10T{time}"}
    assert _stored_json(documents, "../Order Details") == [
        {"price.net": 19.9, "photo": "ok", "note": None, **timestamps}
    ]


def test_failed_table_keeps_existing_documents_while_others_are_overwritten(
    spark, documents
):
    copy_tables(
        {name: spark.range(2) for name in ("grows", "empties", "breaks", "vanishes")},
        documents,
    )
    source = {
        "grows": spark.range(3),
        "empties": spark.range(0),
        "breaks": spark.range(1).selectExpr(
            "string(raise_error('disk on fire')) AS id"
        ),
        "SysDiagrams": spark.range(1),
    }
    result = copy_tables(source, documents)

    assert_rows(
        result.report(),
        [("grows", "copied", 3), ("empties", "copied", 0), ("breaks", "failed", None)],
    )
    assert "disk on fire" in result.failed["breaks"]
    row_counts = {
        name: len(_stored_json(documents, name))
        for name in documents.snapshot().table_names()
    }
    assert row_counts == {"grows": 3, "empties": 0, "breaks": 2, "vanishes": 0}


def test_rental_copy_reports_control_totals_and_missing_table(
    spark, extracts, tmp_path
):
    folder = extracts(
        payment=[payment(1, "0.10", "2024-01-01 09:00")] * 2
        + [payment(2, "0.10", None)],
        shop_master=[member("staff", 1, picture="é😀".encode() + b"\xff")],
    )
    for _ in range(2):
        report = rental_source_copy(
            spark, folder, str(tmp_path / "zone"), also_expected=["vouchers"]
        )
        stats_by_table = {name: stats for name, *stats in report.collect()}
        assert len(stats_by_table) == 15
        assert stats_by_table["payment"] == ["copied", 3, 0.3, 0, 2]
        assert stats_by_table["staff"] == ["copied", 1, 0, 2, 0]
        assert stats_by_table["film"] == ["copied", 0, 0, 0, 0]
        assert stats_by_table["vouchers"] == ["failed", None, None, None, None]


@pytest.mark.parametrize(
    ("system", "tables"),
    [(RENTAL, ["payment", "rental", "film"]), (PAYROLL, ["salary", "employee"])],
)
def test_decimals_timestamps_and_strings_round_trip_exactly(
    spark, awkward, system, tables
):
    extracts = Extracts(spark, awkward)
    copied = CopiedSystem(copy_system(extracts, system).store, system)
    for table in tables:
        assert row_multiset(copied[table]) == row_multiset(
            extracts.source(system)[table]
        )


def test_documents_are_compressed_when_enabled_in_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.output.fileoutputformat.compress", "true")
    session.conf.set(
        "mapreduce.output.fileoutputformat.compress.codec",
        "org.apache.hadoop.io.compress.GzipCodec",
    )
    result = copy_tables(
        {"tills": session.range(3)}, open_document_store(session, str(tmp_path), "shop")
    )
    assert_rows(result.report(), [("tills", "copied", 3)])
    assert list(tmp_path.rglob("*.json.gz"))


def test_read_fails_on_document_schema_mismatch(spark, documents):
    copy_tables(
        {"inventory": spark.sql("SELECT 1 AS inventory_id, 'seven' AS film_id")},
        documents,
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        CopiedSystem(documents, RENTAL)["inventory"].collect()


def test_wrong_landing_zone_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(NotFound, match="payment"):
        CopiedSystem.in_landing_zone(spark, str(tmp_path), RENTAL)["payment"]


def test_reconciliation_detects_missing_duplicates_and_changed_rows(spark, documents):
    def make_df(*rows):
        return spark.createDataFrame(
            list(rows), "a string, b string, price decimal(5,2), seen timestamp_ntz"
        )

    noon = datetime(2024, 1, 1, 12)
    price = Decimal("1.10")
    row = ("x", "y", price, noon)
    copied = {
        "sound": make_df(row, row),
        "short": make_df(row),
        "swapped": make_df(("x", None, price, noon)),
    }
    copy_tables(
        {**copied, "later": make_df(row), "gone": make_df(row), "empty": make_df()},
        documents,
    )

    source = {
        "sound": make_df(row, row),
        "short": make_df(row, row),
        "swapped": make_df((None, "x", price, noon)),
    }
    source |= {
        "later": make_df(("x", "y", price, noon.replace(microsecond=1))),
        "empty": make_df(),
    }
    expected = [
        ("sound", 2, 0, 0),
        ("short", 2, 1, 0),
        ("swapped", 1, 1, 1),
        ("later", 1, 1, 1),
        ("gone", 0, 0, 1),
    ]
    assert_rows(
        reconcile_copy(source, documents.snapshot(), True),
        [*expected, ("empty", 0, 0, 0)],
    )


def test_matching_copy_is_reconciled_in_one_pass_with_minimal_shuffle(spark, documents):
    source = {"tills": spark.range(100_000, numPartitions=2)}
    copy_tables(source, documents)
    with rows_handled(spark) as row_counts:
        report = reconcile_copy(source, documents.snapshot(), True).collect()
    assert report == [("tills", 100_000, 0, 0)]
    assert 200_000 <= row_counts["read"] < 200_010
    assert row_counts["shuffled"] < 10_000


def test_sparse_mismatches_are_counted_without_full_shuffle(spark, documents):
    copy_tables(
        {"tills": spark.range(3, 100_002, numPartitions=2).union(spark.range(7, 8))},
        documents,
    )
    with rows_handled(spark) as row_counts:
        report = reconcile_copy(
            {"tills": spark.range(0, 100_000, 1, 2)}, documents.snapshot(), True
        ).collect()
    assert report == [("tills", 100_000, 3, 3)]
    assert row_counts["shuffled"] < 10_000


def test_all_mismatches_are_counted_when_every_bucket_differs(spark, documents):
    copy_tables({"tills": spark.range(20_000, 45_000)}, documents)
    report = reconcile_copy({"tills": spark.range(30_000)}, documents.snapshot(), True)
    assert_rows(report, [("tills", 30_000, 20_000, 15_000)])


def test_large_table_is_verified_against_compressed_copy(spark, extracts, tmp_path):
    folder = extracts(
        order_detail=[order_line(i, i) for i in range(40_000)] + [order_line(1, 1)]
    )
    report = source_copy_verification(spark, folder, str(tmp_path / "zone"))
    assert_rows(
        report.where("table_name = 'order_detail'"),
        [("ORDERS", "order_detail", 40_001, 0, 0)],
    )
    size_bytes = sum(
        file.stat().st_size for file in (tmp_path / "zone").rglob("part-*")
    )
    assert size_bytes < 2 * Path(folder, "order_detail.parquet").stat().st_size


def test_catalog_extraction_includes_only_base_tables(spark, tmp_path):
    spark.sql("CREATE DATABASE live_shop")
    spark.range(4).write.saveAsTable("live_shop.tills")
    spark.sql("CREATE VIEW live_shop.open_tills AS SELECT * FROM live_shop.tills")
    report = extract_databases(
        spark, {"shop": CatalogDatabase(spark, "live_shop")}, str(tmp_path)
    )
    assert_rows(report, [("shop", "tills", "copied", 4)])


class _FakeDatabase(JdbcDatabase):
    """Fake JDBC database that returns canned results and records the latest read options for each table."""

    def __init__(self, spark, **settings):
        super().__init__(spark, {}, "sales", **settings)
        self.requests = {}

    def _load(self, table, **options):
        self.requests[table] = options
        if table == "INFORMATION_SCHEMA.TABLES":
            tables = [
                ("sales", "Order Details", "BASE TABLE"),
                ("sales", "sums", "VIEW"),
                ("hr", "pay", "BASE TABLE"),
            ]
            return self.spark.createDataFrame(
                tables, ["TABLE_SCHEMA", "TABLE_NAME", "TABLE_TYPE"]
            )
        if table.endswith("bounds"):
            return self.spark.sql(
                "SELECT 1, 1" if "tenant" in table else "SELECT 5, 900"
            )
        return self.spark.sql(
            "SELECT 'a' AS note, 1 AS tenant, 5 AS shop_id, 5 AS line_id"
        )


@pytest.mark.parametrize(
    ("split_columns", "column"),
    [({}, "shop_id"), ({"Order Details": "line_id"}, "line_id")],
)
def test_jdbc_read_is_range_partitioned_on_integer_column(spark, split_columns, column):
    database = _FakeDatabase(spark, connections=4, split_columns=split_columns)
    assert list(dict(database)) == ["Order Details"]
    expected_options = {
        "partitionColumn": column,
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert database.requests['"sales"."Order Details"'] == expected_options
