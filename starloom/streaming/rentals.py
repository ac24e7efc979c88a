"""Streaming jobs for the rental source. Payments are deduplicated, and late-arriving data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import total
from starloom.incremental.rentals import (
    RUNNING_RENTALS,
    book_entries,
    to_payment_entries,
    to_rental_entries,
)
from starloom.operators.frames import union_all
from starloom.operators.merge import merge_into
from starloom.runtime.concurrency import run_concurrently
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import Source
from starloom.sources.table import Table
from starloom.stars.dimensions import build_natural_key_dimensions
from starloom.stars.facts import (
    STORE_REVENUE,
    select_store_payment_columns,
    with_store_payment_keys,
)
from starloom.stars.rejections import STORE_PAYMENT_RULES
from starloom.stars.tables import QUARANTINE
from starloom.streaming.feeds import Inbox, deduplicate_stream

DAILY_STORE_REVENUE = Table(
    "daily_store_revenue",
    "store_id bigint NOT NULL, date_key int NOT NULL, payments bigint NOT NULL, revenue decimal(18,2) NOT NULL",
    slice_by="date_key div 100",
)


def _aggregate_by_store_day(revenue_df: DataFrame) -> DataFrame:
    return revenue_df.groupBy("store_id", "date_key").agg(
        *(total(name).alias(name) for name in ("payments", "revenue"))
    )


def stream_store_revenue(
    inbox: Inbox, store: TableStore, shop: Source
) -> StreamingQuery:
    """Incrementally update daily revenue per store, quarantining payments that fail the store revenue fact's rules."""
    dimensions = build_natural_key_dimensions(shop, STORE_REVENUE.dimensions)

    def apply_batch(txn: Transaction, payments: DataFrame) -> None:
        keyed_df = with_store_payment_keys(payments, shop["staff"], dimensions)
        revenue_df = STORE_PAYMENT_RULES.passed(keyed_df).withColumns(
            {"payments": F.lit(1), "revenue": F.col("amount")}
        )
        rejected_df = STORE_PAYMENT_RULES.rejected(keyed_df).withColumn(
            "fact", F.lit(DAILY_STORE_REVENUE.name)
        )
        run_concurrently(
            store.spark,
            lambda: merge_into(
                txn,
                DAILY_STORE_REVENUE,
                revenue_df,
                ["store_id", "date_key"],
                _aggregate_by_store_day,
            ),
            lambda: txn.append(QUARANTINE, rejected_df),
        )

    payments = deduplicate_stream(select_store_payment_columns(inbox.stream("payment")))
    return inbox.maintain(
        store, DAILY_STORE_REVENUE.name, payments, apply_batch, stateful=True
    )


def stream_rental_fact(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Incrementally update the running rental fact from rentals and payments, regardless of arrival order."""
    payments = (
        inbox.stream("payment")
        .where("rental_id IS NOT NULL")
        .select("payment_id", "rental_id", "amount")
    )
    entries = union_all(
        [
            to_rental_entries(inbox.stream("rental")),
            to_payment_entries(deduplicate_stream(payments)),
        ]
    )
    return inbox.maintain(
        store, RUNNING_RENTALS.name, entries, book_entries, stateful=True
    )
