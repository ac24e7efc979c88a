import pytest
from pyspark.errors import AnalysisException, ParseException

from starloom.runtime.errors import ConcurrentChange, NotFound
from starloom.sources.queries import querying
from starloom.sources.table import Table
from tests.support.compare import assert_rows

NUMBERS = Table("numbers", "id bigint NOT NULL, note string")
OTHERS = Table("others", "id bigint")


def test_missing_table_reads_as_empty_unless_required(store):
    assert store.read(NUMBERS).dtypes == [("id", "bigint"), ("note", "string")]
    assert store.read(NUMBERS).isEmpty()
    with pytest.raises(NotFound, match="numbers"):
        store.snapshot().require(NUMBERS)


def test_write_conforms_to_declared_schema(spark, store):
    stored_df = store.replace(NUMBERS, spark.sql("SELECT 'dropped' AS extra, 7 AS id"))
    assert stored_df.dtypes == [("id", "bigint"), ("note", "string")]
    assert_rows(stored_df, [(7, None)])


def test_transaction_commits_atomically_on_exit(spark, store):
    with store.draft() as txn:
        txn.replace(NUMBERS, spark.range(1))
        assert txn.read(NUMBERS).count() == 1 and store.snapshot().table_names() == []
        txn.replace(OTHERS, spark.range(2))
    assert store.snapshot().table_names() == ["numbers", "others"]


def test_not_null_violation_aborts_transaction(spark, store):
    store.replace(OTHERS, spark.range(1))
    with pytest.raises(
        Exception, match="numbers.id must not be null"
    ), store.draft() as txn:
        txn.replace(OTHERS, spark.range(5))
        txn.replace(NUMBERS, spark.sql("SELECT bigint(NULL) AS id"))
    assert_rows(store.read(OTHERS), [(0,)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    previous_df = store.replace(OTHERS, spark.range(1))
    store.replace(OTHERS, previous_df.selectExpr("id + 10 AS id"))
    assert_rows(previous_df, [(0,)])
    assert_rows(store.read(OTHERS), [(10,)])
    (replaced_dir,) = store.unlisted_folders()
    assert all(replaced_dir in file for file in previous_df.inputFiles())


def test_concurrent_write_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentChange), store.draft() as stale_txn:
        stale_txn.replace(OTHERS, spark.range(5))
        store.replace(OTHERS, spark.range(1))
    assert_rows(store.read(OTHERS), [(0,)])


def test_appends_are_compacted_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr("starloom.sources.store.APPENDS_BEFORE_GATHERING", 3)
    for row_id in range(7):
        with store.draft() as txn:
            assert_rows(
                txn.append(OTHERS, spark.range(row_id, row_id + 1)), [(row_id,)]
            )
    assert len(txn.slices(OTHERS)) == 3
    assert_rows(store.read(OTHERS), [(row_id,) for row_id in range(7)])


def test_partition_overwrite_rejects_rows_in_retained_partitions(spark, store):
    partitioned_table = Table("sliced", "id bigint", slice_by="id % 2")
    store.replace(partitioned_table, spark.range(4))
    with pytest.raises(ValueError, match="were to be kept"), store.draft() as txn:
        txn.replace_slices(partitioned_table, ["0"], spark.range(2))
    assert store.read(partitioned_table).count() == 4


def test_partition_overwrite_leaves_only_replaced_partition_unreferenced(spark, store):
    partitioned_table = Table("sliced", "id bigint", slice_by="id % 2")
    store.replace(partitioned_table, spark.range(4))
    with store.draft() as txn:
        replaced_dir = txn.slices(partitioned_table)["0"]
        txn.replace_slices(partitioned_table, ["0"], spark.range(1))
    assert store.unlisted_folders() == [f"{store.root}/{replaced_dir}"]
    assert_rows(store.read(partitioned_table), [(0,), (1,), (3,)])


def test_listing_unreferenced_directories_requires_existing_store(store):
    with pytest.raises(NotFound):
        store.unlisted_folders()


def test_queries_use_given_tables_without_modifying_session_views(spark):
    session = spark.newSession()
    session.range(100).createTempView("numbers")
    with querying(session, {"numbers": session.range(3)}) as query:
        result_df = query(
            "WITH odd AS (SELECT * FROM numbers WHERE id % 2 = 1) SELECT count(*), ';' FROM odd; -- one"
        )
    assert result_df.first() == (1, ";")
    assert [table.name for table in session.catalog.listTables()] == ["numbers"]
    assert session.table("numbers").count() == 100


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW numbers",
        "SET a = 1",
        "INSERT INTO numbers VALUES (1)",
        "SELECT 1; DROP VIEW numbers",
        "",
    ],
)
def test_rejects_non_query_statements(spark, statement):
    with querying(spark, {"numbers": spark.range(3)}) as query, pytest.raises(
        (ParseException, AnalysisException)
    ):
        query(statement)
