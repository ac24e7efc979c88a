"""Test that incremental extraction produces the same result as a full copy."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.landing.copy import copy_tables
from starloom.landing.increments import extract_new_rows
from starloom.sources.documents import open_document_store
from starloom.sources.store import Transaction
from tests.support.compare import assert_rows, row_multiset


@pytest.fixture
def documents(spark, tmp_path):
    return open_document_store(spark, str(tmp_path), "tills")


def _rows(spark, count: int, timestamp_type: str = "TIMESTAMP_NTZ"):
    timestamp_expr = f"{timestamp_type} '2024-07-01 09:30:00.000001' + make_dt_interval(0, 0, 0, id * 0.000001)"
    return spark.range(count).selectExpr("id", f"{timestamp_expr} AS loaded_at")


def _ids(documents, name: str):
    return documents.snapshot().read_all()[name].select("id")


@pytest.mark.parametrize("kind", ["TIMESTAMP_NTZ", "TIMESTAMP_LTZ"])
def test_appends_each_row_once_and_preserves_existing_files(spark, documents, kind):
    def extract(count: int) -> int:
        return extract_new_rows(
            {"sale": _rows(spark, count, kind)}, documents
        ).appended["sale"]

    assert (extract(0), extract(2)) == (0, 2)
    existing_files = set(_ids(documents, "sale").inputFiles())
    assert (extract(3), extract(3)) == (1, 0)
    assert_rows(_ids(documents, "sale"), [(0,), (1,), (2,)])
    assert existing_files < set(_ids(documents, "sale").inputFiles())


def test_day_truncation_applies_to_documents_but_not_watermark(spark, documents):
    increment = extract_new_rows(
        {"sale": _rows(spark, 2)}, documents, cut_to_day=["sale"]
    )
    assert_rows(increment.report(), [("sale", 2, datetime(2024, 7, 1, 9, 30, 0, 2))])
    assert row_multiset(documents.snapshot().read_all()["sale"], "loaded_at") == {
        (datetime(2024, 7, 1),): 2
    }


def test_table_and_commit_failures_do_not_lose_or_duplicate_rows(
    spark, documents, monkeypatch
):
    first = extract_new_rows(
        {"good": _rows(spark, 1), "bad": _rows(spark, 1)}, documents
    )
    failing_df = _rows(spark, 2).withColumn(
        "id", F.raise_error("lost connection").cast("bigint")
    )
    second = extract_new_rows({"good": _rows(spark, 2), "bad": failing_df}, documents)
    assert list(second.outcome.failed) == ["bad"] and second.appended == {"good": 1}
    assert second.marks["bad"] == first.marks["bad"]

    source = {"good": _rows(spark, 3), "bad": _rows(spark, 3)}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "_publish", lambda _: 1 / 0)
        extract_new_rows(source, documents)
    assert extract_new_rows(source, documents).appended == {"good": 1, "bad": 2}
    assert (
        row_multiset(_ids(documents, "good"))
        == row_multiset(_ids(documents, "bad"))
        == row_multiset(spark.range(3))
    )


def test_incremental_extract_after_full_copy_does_not_duplicate_rows(spark, documents):
    extract_new_rows({"sale": _rows(spark, 1)}, documents)
    copy_tables({"sale": _rows(spark, 2)}, documents)
    extract_new_rows({"sale": _rows(spark, 3)}, documents)
    assert_rows(_ids(documents, "sale"), [(0,), (1,), (2,)])
