"""Track what a store has already ingested so that each row is applied exactly once.

Numbered batches, such as streaming micro-batches, are tracked by batch ID. Cumulative extracts have no ID and are
tracked by a content digest per ``loaded_at`` date. Both kinds of state are committed with the tables they affect.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import start_of_day
from starloom.operators.frames import create_literal_df
from starloom.sources.store import Transaction, Snapshot
from starloom.sources.table import Table

INGESTED_DAYS = Table("taken_days", "load_day date NOT NULL, digest string NOT NULL")

# Maps each load date to a digest of its rows.
DigestsByDay = dict[date, str]


def claim_delivery(txn: Transaction, feed: str, batch_id: int) -> bool:
    """Mark a feed's batch as applied, returning False if it already was. Batches may arrive in any order."""
    applied_ranges = txn.marks.get(f"deliveries/{feed}", [])
    if any(start <= batch_id <= end for start, end in applied_ranges):
        return False
    merged_ranges: list[list[int]] = []
    for start, end in sorted([*applied_ranges, [batch_id, batch_id]]):
        if merged_ranges and merged_ranges[-1][1] + 1 == start:
            merged_ranges[-1][1] = end
        else:
            merged_ranges.append([start, end])
    txn.marks[f"deliveries/{feed}"] = merged_ranges
    return True


def _read_ingested_days(snapshot: Snapshot, feed: str) -> DigestsByDay:
    return dict(snapshot.read(INGESTED_DAYS, [feed]).collect())


def find_changed_days(
    snapshot: Snapshot, feed: str, extract: DataFrame
) -> DigestsByDay:
    """Return the digests of load dates that are new or changed since ingestion. No source rows are shuffled."""
    digest_expr = F.concat_ws(
        "/", F.count("*"), F.sum(F.xxhash64(*extract.columns).cast("decimal(20,0)"))
    )
    source_digests = extract.groupBy(F.col("loaded_at").cast("date")).agg(digest_expr)
    ingested_digests = _read_ingested_days(snapshot, feed)
    return {
        day: digest
        for day, digest in source_digests.collect()
        if ingested_digests.get(day) != digest
    }


def record_ingested_days(txn: Transaction, feed: str, digests: DigestsByDay) -> None:
    """Record the load dates and digests returned by :func:`find_changed_days` as ingested."""
    records = [
        {"load_day": day, "digest": digest}
        for day, digest in (_read_ingested_days(txn, feed) | digests).items()
    ]
    txn.replace_slice(
        INGESTED_DAYS, feed, create_literal_df(txn.spark, records, INGESTED_DAYS.ddl)
    )


def filter_by_load_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the rows loaded on any of ``days``. The date range predicate is pushed down to the scan."""
    if not days:
        return df.where("false")
    in_date_range = F.col("loaded_at").between(
        start_of_day(min(days)), start_of_day(max(days)) + F.expr("INTERVAL 1 DAY")
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return df.where(in_date_range).where(f"date(loaded_at) IN ({date_literals})")
