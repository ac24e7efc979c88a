"""Copy each table in a source to its own document collection."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.operators.frames import create_literal_df, union_all, union_labelled
from starloom.runtime.concurrency import map_concurrently
from starloom.runtime.errors import summarize_error
from starloom.sources.documents import (
    CopiedSystem,
    to_documents,
    define_collection,
    open_document_store,
)
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import ORDERS, PAYROLL, RENTAL, Source, SourceSystem

log = logging.getLogger(__name__)

# Lowercase names of tables created by database tools. They hold no business data.
SYSTEM_TABLES = {"sysdiagrams"}

# Key for a table's incremental extraction watermark.
WATERMARK_KEY_TEMPLATE = "extracted_up_to/{}"


@dataclass(frozen=True)
class ControlTotal:
    """A metric used to reconcile a copy with its source.

    ``terms`` maps each applicable table to the per-document expression that feeds ``aggregate``.
    """

    name: str
    term_type: str
    aggregate: Callable[[str], Column]
    terms: Mapping[str, Column]


@dataclass(frozen=True)
class CopyResult:
    """The tables copied into ``store`` and the error message for each table that failed."""

    store: TableStore
    copied: list[str]
    failed: dict[str, str]

    def report(
        self, system: SourceSystem | None = None, controls: Sequence[ControlTotal] = ()
    ) -> DataFrame:
        """Return each table's ``status``, document count and control totals, computed in one pass over the copy.

        Documents are read with the schemas declared by ``system`` if given, otherwise with their stored schemas.
        """
        documents = (
            CopiedSystem(self.store, system)
            if system
            else self.store.snapshot().read_all()
        )
        status_records = [
            {"table_name": name, "is_copied": name in self.copied}
            for name in [*self.copied, *self.failed]
        ]
        column_defs = ["table_name string", "is_copied boolean", "document int"]
        column_defs += [f"{control.name} {control.term_type}" for control in controls]
        dfs = [
            create_literal_df(self.store.spark, status_records, ", ".join(column_defs))
        ]
        for name in self.copied:
            control_columns = [
                c.terms[name].cast(c.term_type).alias(c.name)
                for c in controls
                if name in c.terms
            ]
            dfs.append(
                documents[name].select(
                    F.lit(name).alias("table_name"),
                    F.lit(1).alias("document"),
                    *control_columns,
                )
            )

        is_copied = F.bool_or("is_copied")
        metrics = {
            "documents": F.count("document"),
            **{c.name: c.aggregate(c.name) for c in controls},
        }
        status = F.when(is_copied, "copied").otherwise("failed").alias("status")
        metric_columns = (
            F.when(is_copied, metric).alias(name) for name, metric in metrics.items()
        )
        return union_all(dfs).groupBy("table_name").agg(status, *metric_columns)


def copy_tables_concurrently(
    txn: Transaction, tables: Iterable[str], copy_table: Callable[[str], None]
) -> CopyResult:
    """Call ``copy_table`` concurrently for each non-system table. Failures are logged and do not stop other tables."""
    names = [
        name for name in dict.fromkeys(tables) if name.lower() not in SYSTEM_TABLES
    ]
    errors = {}

    def try_copy(name: str) -> None:
        try:
            copy_table(name)
        except Exception as error:
            errors[name] = summarize_error(error)
            log.warning("table %s was not copied: %s", name, errors[name])

    map_concurrently(txn.spark, try_copy, names)
    return CopyResult(txn.store, [name for name in names if name not in errors], errors)


def copy_tables(
    source: Source,
    store: TableStore,
    keep_time_of_day: bool = True,
    also_expected: Iterable[str] = (),
) -> CopyResult:
    """Overwrite the store's collections with a full copy of the source tables.

    A table that fails, such as one in ``also_expected`` that the source lacks, keeps its existing documents.
    Collections whose source table no longer exists are truncated. Watermarks are reset for all but failed tables.
    """
    with store.draft() as txn:

        def copy_table(name: str) -> None:
            documents = to_documents(source[name], keep_time_of_day)
            txn.replace(define_collection(name, documents), documents)

        result = copy_tables_concurrently(txn, [*source, *also_expected], copy_table)
        for name in set(txn.table_names()) - set(result.failed):
            txn.marks.pop(WATERMARK_KEY_TEMPLATE.format(name), None)
            if name not in result.copied:
                txn.clear(txn.table(name))
    return result


def copy_system(
    extracts: Extracts,
    system: SourceSystem,
    target: str | None = None,
    also_expected: Iterable[str] = (),
) -> CopyResult:
    """Copy one system's extracts into its collections in the landing zone ``target``."""
    store = open_document_store(extracts.spark, target, system.label)
    return copy_tables(
        extracts.source(system), store, system.keeps_time_of_day, also_expected
    )


def extract_databases(
    spark: SparkSession, databases: Mapping[str, Source], target: str | None = None
) -> DataFrame:
    """Copy every base table of each named live database into the landing zone and report each table's status."""

    def extract_database(name: str) -> DataFrame:
        return copy_tables(
            databases[name], open_document_store(spark, target, name)
        ).report()

    return union_labelled(
        "source",
        dict(zip(databases, map_concurrently(spark, extract_database, databases))),
    )


def _money_control_total(name: str, table: str, column: str) -> ControlTotal:
    # Sum as decimals so the total does not depend on row order.
    return ControlTotal(
        name, "decimal(18,2)", lambda c: total(c).cast("double"), {table: F.col(column)}
    )


def count_non_midnight_timestamps(*columns: str) -> Column:
    """Count the timestamps in each row that are neither null nor at midnight."""
    return sum(
        (F.col(name) != F.col(name).cast("date")).eqNullSafe(True).cast("int")
        for name in columns
    )


def rental_source_copy(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    also_expected: Iterable[str] = (),
) -> DataFrame:
    """Copy the rental source, preserving time of day, and report each table's status and control totals."""
    result = copy_system(Extracts(spark, folder), RENTAL, target, also_expected)
    non_midnight_counts = {
        "rental": count_non_midnight_timestamps("rental_date", "return_date"),
        "payment": count_non_midnight_timestamps("payment_date", "loaded_at"),
    }
    controls = [
        _money_control_total("amount_sum", "payment", "amount"),
        ControlTotal(
            "decoded_chars", "int", total, {"staff": F.char_length("picture")}
        ),
        ControlTotal("timed_values", "int", total, non_midnight_counts),
    ]
    return result.report(RENTAL, controls)


def order_source_copy(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    also_expected: Iterable[str] = (),
) -> DataFrame:
    """Copy the order source, truncating timestamps to the day, and report each table's status and control totals."""
    result = copy_system(Extracts(spark, folder), ORDERS, target, also_expected)
    controls = [
        _money_control_total("price_sum", "order_detail", "unit_price"),
        ControlTotal(
            "decoded_chars", "int", total, {"employee": F.char_length("photo")}
        ),
        ControlTotal(
            "distinct_order_dates",
            "timestamp_ntz",
            F.count_distinct,
            {"order_header": F.col("order_date")},
        ),
    ]
    return result.report(ORDERS, controls)


def payroll_source_copy(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    also_expected: Iterable[str] = (),
) -> DataFrame:
    """Copy the payroll source, casting dates to timestamps, and report each table's status and control totals."""
    result = copy_system(Extracts(spark, folder), PAYROLL, target, also_expected)
    snapshot = result.store.snapshot()
    effective_dated_tables = [
        name for name in result.copied if "from_date" in snapshot.table(name).columns
    ]
    controls = [
        _money_control_total("amount_sum", "salary", "amount"),
        ControlTotal(
            "first_from",
            "timestamp_ntz",
            F.min,
            dict.fromkeys(effective_dated_tables, F.col("from_date")),
        ),
        ControlTotal(
            "last_to",
            "timestamp_ntz",
            F.max,
            dict.fromkeys(effective_dated_tables, F.col("to_date")),
        ),
    ]
    return result.report(PAYROLL, controls)
