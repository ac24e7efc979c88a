"""Streaming jobs must match batch results when input arrives out of order across micro-batches and restarts."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom.incremental.rentals import read_rental_fact
from starloom.incremental.sales import read_sales_mart
from starloom.marts.sales import sales_mart_fraction_discount
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, TableStore
from starloom.sources.table import Table
from starloom.stars import tables
from starloom.stars.facts import STORE_REVENUE
from starloom.stars.load import load_stars
from starloom.streaming import orders, rentals
from starloom.streaming.feeds import Inbox, deduplicate_stream
from tests.support.awkward import edge_case_tables
from tests.support.compare import assert_rows, row_multiset
from tests.support.extracts import parse_timestamp, header, payment, write_file
from tests.support.work import rows_handled

ROWS = edge_case_tables(seed=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def streamed(inbox, store, tmp_path):
    """Provide a helper that runs a job on two files per table, restarts it on a third, and returns the snapshot."""

    def run_stream(job, *table_names: str, static=None):
        shuffled = {
            name: random.Random(0).sample(ROWS[name], len(ROWS[name]))
            for name in table_names
        }
        for parts in ([0, 1], [2]):
            for name, rows in shuffled.items():
                for part in parts:
                    write_file(
                        tmp_path / "inbox" / name / f"{part}.parquet",
                        name,
                        rows[part::3],
                    )
            (
                job(inbox, store) if static is None else job(inbox, store, static)
            ).awaitTermination()
        return store.snapshot()

    return run_stream


def _date_key(timestamp) -> int | None:
    return timestamp and timestamp.year * 10000 + timestamp.month * 100 + timestamp.day


def test_store_revenue(spark, awkward, streamed):
    rental_source = Extracts(spark, awkward).rental
    snapshot = streamed(rentals.stream_store_revenue, "payment", static=rental_source)

    star = load_stars(rental_source, TableStore(spark), [STORE_REVENUE])
    revenue_df = (
        star.read(STORE_REVENUE.fact)
        .join(star.read(tables.DIM_STORE), "store_key")
        .fillna({"amount": 0})
    )
    expected_df = revenue_df.groupBy("store_id", "date_key").agg(
        F.count("*"), F.sum("amount")
    )
    assert row_multiset(snapshot.read(rentals.DAILY_STORE_REVENUE)) == row_multiset(
        expected_df
    )
    assert row_multiset(snapshot.read(tables.QUARANTINE).drop("fact")) == row_multiset(
        star.read(tables.QUARANTINE).drop("fact")
    )


def test_rental_fact(streamed):
    payments = {row["payment_id"]: row for row in ROWS["payment"]}.values()
    expected = []
    for rental in ROWS["rental"]:
        amounts = [
            row["amount"] or 0
            for row in payments
            if row["rental_id"] == rental["rental_id"]
        ]
        date_keys = _date_key(rental["rental_date"]), _date_key(rental["return_date"])
        expected.append((rental["rental_id"], *date_keys, len(amounts), sum(amounts)))
    assert_rows(
        read_rental_fact(streamed(rentals.stream_rental_fact, "rental", "payment")),
        expected,
    )


def test_sales_mart(spark, awkward, streamed):
    mart_df = read_sales_mart(
        streamed(
            orders.stream_sales_mart,
            "order_detail",
            static=Extracts(spark, awkward).orders,
        )
    )
    assert row_multiset(mart_df) == row_multiset(
        sales_mart_fraction_discount(spark, awkward), *mart_df.columns
    )


def test_order_counts(streamed):
    latest_headers = {
        row["order_id"]: row
        for row in sorted(ROWS["order_header"], key=lambda row: row["doc_id"])
    }
    employee_dates = [
        (row["employee_id"], row["order_date"]) for row in latest_headers.values()
    ]
    counts = Counter(
        (employee_id, day and day.year, day and day.month)
        for employee_id, day in employee_dates
    )
    snapshot = streamed(orders.stream_order_counts, "order_header")
    assert_rows(
        snapshot.read(orders.ORDER_COUNTS),
        [(*group, count) for group, count in counts.items()],
    )


def test_rule_monitor(spark, awkward, streamed):
    source = Extracts(spark, awkward).orders
    snapshot = streamed(orders.stream_rule_monitor, "order_detail", static=source)

    order_ids = {row["order_id"] for row in ROWS["order_header"]}
    product_ids = {
        row["id"] for row in ROWS["order_master"] if row["collection"] == "product"
    }
    metrics_by_day, violation_counts = {}, Counter()
    for row in ROWS["order_detail"]:
        violations = {
            "no_header": row["order_id"] not in order_ids,
            "no_product": row["product_id"] not in product_ids,
            "negative_value": any(
                (row[measure] or 0) < 0
                for measure in ("quantity", "unit_price", "discount")
            ),
        }
        metrics_by_day.setdefault(row["loaded_at"].date(), []).append(
            (1, *violations.values(), not any(violations.values()))
        )
        violation_counts[(tuple(rule for rule in violations if violations[rule]),)] += 1

    clean_df = snapshot.read(orders.CLEAN_LINES)
    quarantined_df = snapshot.read(orders.QUARANTINED_LINES)
    assert_rows(
        snapshot.read(orders.DAILY_LINE_QUALITY),
        [(day, *map(sum, zip(*metrics))) for day, metrics in metrics_by_day.items()],
    )
    assert (
        clean_df.count() == violation_counts.pop(((),))
        and row_multiset(quarantined_df, "broken_rules") == violation_counts
    )
    assert row_multiset(clean_df) + row_multiset(
        quarantined_df.drop("broken_rules")
    ) == row_multiset(source["order_detail"])


@pytest.mark.parametrize(
    "job", [rentals.stream_rental_fact, orders.stream_order_counts]
)
def test_small_batch_does_not_rewrite_large_month(spark, store, tmp_path, job):
    def ingest_batch(filename: str, ids: range, **row_factories) -> None:
        for table in ("rental", "payment", "order_header"):
            rows = (
                list(map(row_factories[table], ids)) if table in row_factories else []
            )
            write_file(tmp_path / "inbox" / table / filename, table, rows)
        job(Inbox(spark, str(tmp_path / "inbox")), store).awaitTermination()

    ingest_batch(
        "month.parquet",
        range(30_000),
        rental=lambda row_id: {
            "rental_id": row_id,
            "rental_date": parse_timestamp("2024-01-09"),
        },
        order_header=lambda row_id: header(row_id, row_id, "2024-01-09"),
    )
    with rows_handled(spark) as row_counts:
        ingest_batch(
            "few.parquet",
            range(0, 30_000, 3000),
            payment=lambda row_id: payment(row_id, "1.00", rental_id=row_id),
            order_header=lambda row_id: header(row_id + 30_000, row_id, "2024-02-09"),
        )
    assert 0 < row_counts["written"] < 200 and row_counts["shuffled"] < 500


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_writes_exactly_once_after_batch_failure(
    inbox, store, tmp_path, monkeypatch, published
):
    sink_table = Table("seen", "payment_id bigint")
    original_commit = Transaction._publish
    store.reserve_for("stream of seen")

    def crash_on_commit(txn):
        if published:
            original_commit(txn)
        raise RuntimeError("power cut")

    def ingest_batch(filename: str, *payment_ids: int) -> None:
        write_file(
            tmp_path / "inbox/payment" / filename,
            "payment",
            [payment(payment_id, "1.00") for payment_id in payment_ids],
        )
        payments_df = deduplicate_stream(inbox.stream("payment").select("payment_id"))
        inbox.maintain(
            store,
            "seen",
            payments_df,
            lambda txn, batch_df: txn.append(sink_table, batch_df),
            True,
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "_publish", crash_on_commit)
        ingest_batch("first.parquet", 1, 1, 2)
    ingest_batch("second.parquet", 2, 3)
    assert_rows(store.read(sink_table), [(1,), (2,), (3,)])


@pytest.mark.parametrize("stateful", [False, True])
def test_micro_batches_use_adaptive_query_execution(inbox, store, tmp_path, stateful):
    write_file(
        tmp_path / "inbox/payment/first.parquet", "payment", [payment(1, "1.00")]
    )
    payments_df = inbox.stream("payment")
    settings = []

    def capture_settings(txn, batch_df):
        config_keys = (
            "spark.sql.adaptive.enabled",
            "spark.sql.adaptive.forceOptimizeSkewedJoin",
        )
        settings.extend(map(batch_df.sparkSession.conf.get, config_keys))

    source_df = deduplicate_stream(payments_df) if stateful else payments_df
    inbox.maintain(
        store, "probe", source_df, capture_settings, stateful
    ).awaitTermination()
    assert settings == ["true", "true"]
