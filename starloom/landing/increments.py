"""Watermark-based incremental extraction from an append-only source.

Each table's watermark is the latest load time extracted. It is committed atomically with the documents, so an
interrupted run never loses or duplicates rows. The source must not add rows timestamped at or before the
watermark; a full copy is needed to pick up any such rows.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from datetime import timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from starloom.functions.columns import total
from starloom.landing.copy import (
    WATERMARK_KEY_TEMPLATE,
    CopyResult,
    copy_tables_concurrently,
    count_non_midnight_timestamps,
)
from starloom.operators.frames import (
    create_literal_df,
    union_labelled,
    write_with_count,
)
from starloom.sources.documents import to_documents, define_collection
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import Source


@dataclass(frozen=True)
class IncrementalExtractResult:
    """Result of one run: the copy ``outcome``, per-table ``appended`` counts, and resulting watermarks (``marks``)."""

    outcome: CopyResult
    appended: dict[str, int]
    marks: dict[str, str | None]

    def report(self) -> DataFrame:
        """Return ``table_name``, ``appended`` and ``mark`` (the watermark) for every table, including failed ones."""
        records = [
            {
                "table_name": name,
                "appended": self.appended.get(name, 0),
                "mark": watermark,
            }
            for name, watermark in self.marks.items()
        ]
        return create_literal_df(
            self.outcome.store.spark,
            records,
            "table_name string, appended bigint, mark timestamp_ntz",
        )


def _append_new_rows(
    txn: Transaction, name: str, df: DataFrame, time_column: str, keep_time_of_day: bool
) -> int:
    def to_time_literal(value: str) -> Column:
        return F.lit(value).cast(df.schema[time_column].dataType)

    watermark = txn.marks.get(WATERMARK_KEY_TEMPLATE.format(name))
    new_rows = (
        df
        if watermark is None
        else df.where(df[time_column] > to_time_literal(watermark))
    )
    (new_watermark,) = new_rows.agg(F.max(df[time_column])).first()
    if new_watermark is None and watermark is not None:
        return 0
    if new_watermark is not None:
        has_timezone = isinstance(df.schema[time_column].dataType, TimestampType)
        new_watermark = (
            new_watermark.astimezone(timezone.utc) if has_timezone else new_watermark
        ).isoformat()
        # Cap at the new watermark so rows that arrive during the read are left for the next run.
        new_rows = new_rows.where(
            (df[time_column] <= to_time_literal(new_watermark))
            | df[time_column].isNull()
        )

    documents = to_documents(new_rows, keep_time_of_day)
    collection = define_collection(name, documents)
    stale_partitions = txn.slices(collection) if watermark is None else ()
    _, appended_count = write_with_count(
        documents,
        partial(
            txn.replace_slice,
            collection,
            f"to {new_watermark}",
            dropping=stale_partitions,
        ),
    )
    txn.marks[WATERMARK_KEY_TEMPLATE.format(name)] = new_watermark
    return appended_count


def extract_new_rows(
    source: Source,
    store: TableStore,
    time_column: str = "loaded_at",
    cut_to_day: Container[str] = (),
) -> IncrementalExtractResult:
    """Append rows whose ``time_column`` is after their table's watermark, leaving existing documents unchanged.

    A table with no watermark is loaded in full, replacing any earlier copy. Tables in ``cut_to_day`` have their
    timestamps truncated to midnight, but not their watermark. A table that fails keeps its documents and watermark.
    """
    appended_counts = {}
    with store.draft() as txn:

        def extract_table(name: str) -> None:
            appended_counts[name] = _append_new_rows(
                txn, name, source[name], time_column, name not in cut_to_day
            )

        result = copy_tables_concurrently(txn, source, extract_table)
    watermarks = {
        name: txn.marks.get(WATERMARK_KEY_TEMPLATE.format(name))
        for name in [*result.copied, *result.failed]
    }
    return IncrementalExtractResult(result, appended_counts, watermarks)


def profile_timestamps(store: TableStore, time_column: str = "loaded_at") -> DataFrame:
    """Count the documents, non-midnight timestamps and distinct load times in each collection."""

    def profile_collection(documents: DataFrame) -> DataFrame:
        timestamp_columns = [
            name for name, dtype in documents.dtypes if dtype.startswith("timestamp")
        ]
        return documents.agg(
            F.count("*").alias("documents"),
            total(count_non_midnight_timestamps(*timestamp_columns)).alias(
                "timed_values"
            ),
            F.count_distinct(time_column).alias("distinct_load_times"),
        )

    return union_labelled(
        "table_name",
        {
            name: profile_collection(df)
            for name, df in store.snapshot().read_all().items()
        },
    )
