"""Incrementally maintain a rental fact table from rentals and payments that may arrive in either order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.functions.dates import date_key
from starloom.functions.money import cents
from starloom.operators.frames import union_all
from starloom.operators.lookups import filter_by_keys
from starloom.operators.merge import read_current, upsert
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.sources.table import Table
from starloom.sources.views import deduplicate_payments

# Payments that arrive before their rental are aggregated in a separate partition. ``amount_before`` is the amount
# at the initial load, and ``merged_payments`` counts the payments merged since then.
RUNNING_RENTALS = Table(
    "running_rentals",
    """rental_id bigint NOT NULL, rental_date_key int, return_date_key int, payments bigint NOT NULL,
    amount decimal(18,2) NOT NULL, amount_before decimal(18,2) NOT NULL, merged_payments bigint NOT NULL,
    has_arrived boolean NOT NULL""",
    slice_by="IF(has_arrived, string(rental_date_key div 100), 'waiting')",
)
MERGED_PAYMENTS = Table(
    "merged_payments",
    "payment_id bigint NOT NULL, rental_id bigint, amount decimal(10,2)",
)


def to_rental_entries(rentals: DataFrame) -> DataFrame:
    """Convert rentals to entries for :func:`book_entries`."""
    date_keys = (
        date_key(column).alias(f"{column}_key")
        for column in ("rental_date", "return_date")
    )
    return rentals.select("rental_id", *date_keys, F.lit(True).alias("has_arrived"))


def to_payment_entries(payments: DataFrame, first_load: bool = False) -> DataFrame:
    """Convert payments to entries for :func:`book_entries`. Each payment must be applied only once."""
    tracking_expr = "amount AS amount_before" if first_load else "1 AS merged_payments"
    return payments.selectExpr("rental_id", "1 AS payments", "amount", tracking_expr)


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("rental_id").agg(
        F.max("rental_date_key").alias("rental_date_key"),
        F.max("return_date_key").alias("return_date_key"),
        *(total(name).alias(name) for name in ("payments", "merged_payments")),
        *(cents(F.sum(name)).alias(name) for name in ("amount", "amount_before")),
        (F.count_if("has_arrived") > 0).alias("has_arrived"),
    )


def book_entries(txn: Transaction, *entries: DataFrame) -> None:
    """Upsert entries into the fact table. Each entry has a ``rental_id`` and the fact columns it contributes to."""
    changes = union_all([RUNNING_RENTALS.empty(txn.spark), *entries])
    upsert(txn, RUNNING_RENTALS, changes, _aggregate_entries)


def register_new_payments(txn: Transaction, payments: DataFrame) -> DataFrame:
    """Append new payments to ``MERGED_PAYMENTS`` and return them as entries for :func:`book_entries`."""
    incoming = deduplicate_payments(
        payments.where("rental_id IS NOT NULL"), "rental_id", "amount"
    )
    existing = filter_by_keys(txn.read(MERGED_PAYMENTS), incoming, "payment_id")
    new_payments = txn.append(
        MERGED_PAYMENTS, incoming.join(existing, "payment_id", "left_anti")
    )
    return to_payment_entries(new_payments, first_load=not txn.slices(RUNNING_RENTALS))


def _read_arrived_rentals(snapshot: Snapshot) -> DataFrame:
    return read_current(snapshot, RUNNING_RENTALS).where("has_arrived")


def read_rental_fact(snapshot: Snapshot) -> DataFrame:
    """Return each ingested rental with its payment count and total amount to date."""
    return _read_arrived_rentals(snapshot).select(
        "rental_id", "rental_date_key", "return_date_key", "payments", "amount"
    )


def read_merged_amounts(snapshot: Snapshot) -> DataFrame:
    """Return each rental's initial-load amount, current amount, and number of payments merged in between."""
    return _read_arrived_rentals(snapshot).select(
        "rental_id", "amount_before", "amount", "merged_payments"
    )


def merge_payments(
    store: TableStore, payments: DataFrame, rentals: DataFrame | None = None
) -> None:
    """Merge new payments, and any new rentals and returns, into the fact table. Already merged rows are ignored."""
    with store.draft() as txn:
        txn.reserve_for("merged rental fact")
        entries = [register_new_payments(txn, payments)]
        if rentals is not None:
            rental_entries = to_rental_entries(rentals)
            entries.append(
                rental_entries.subtract(
                    _read_arrived_rentals(txn).select(rental_entries.columns)
                )
            )
        book_entries(txn, *entries)


def update_rental_fact(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge new rentals and payments into the target's rental fact table and return the amounts per rental."""
    rental_source = Extracts(spark, folder).rental
    store = TableStore(spark, target)
    merge_payments(store, rental_source["payment"], rental_source["rental"])
    return read_merged_amounts(store.snapshot())
