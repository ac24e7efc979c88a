"""Logged jobs that execute a registry of validation rules and set the run status from the results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.money import Discount
from starloom.governance.runs import Run, RunLog, utc_now
from starloom.marts.refresh import ProgressCallback, refresh_marts
from starloom.quality.registry import VALIDATION_RULES, register_standard_rules
from starloom.quality.runner import record_results, run_rules
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import ORDERS, PAYROLL, SYSTEMS
from starloom.warehouse.loads import load_extracts
from starloom.warehouse.tables import ALL_TABLES, DIM_DATE

# Job name logged for governed runs, and the notes recorded when validation passes or fails.
GOVERNED_JOB = "DataMart_ETL_With_Governance"
PASSED_NOTE = "ETL and validations completed successfully."
FAILED_NOTE = "ETL completed but {} critical validation failures were detected."

# A rule registry and the tables its rules query.
RulesAndTables = tuple[DataFrame, Mapping[str, DataFrame]]


def validate(
    run: Run, txn: Transaction, registry: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Execute the registry's rules, store and return the results, and fail the run on any critical violation.

    A record that violates two rules counts as two rejections. Rules that cannot be executed are not counted.
    """
    results = run_rules(registry, tables)
    failed_results = [result for result in results if result.records_failed > 0]
    run.records_rejected = sum(result.records_failed for result in failed_results)
    run.notes = PASSED_NOTE
    if critical_count := sum(
        result.records_failed for result in failed_results if result.is_critical
    ):
        run.fail(FAILED_NOTE.format(critical_count))
    return record_results(txn, run.run_id, utc_now(), results)


def validate_warehouse(run: Run, txn: Transaction) -> DataFrame:
    """Validate all tables against the store's rule registry, which always includes the standard rules."""
    register_standard_rules(txn)
    missing_tables = {
        table.name: txn.read(table)
        for table in ALL_TABLES
        if table.name not in txn.table_names()
    }
    return validate(
        run, txn, txn.read(VALIDATION_RULES), {**missing_tables, **txn.read_all()}
    )


def check_warehouse(store: TableStore) -> tuple[Run, DataFrame]:
    """Execute :func:`validate_warehouse` as a standalone logged run. Return the finished run and its results."""
    with RunLog(store).run("Warehouse_Validation") as run, store.draft() as txn:
        txn.require(DIM_DATE)
        return run, validate_warehouse(run, txn)


def _refresh_and_validate(
    run: Run,
    store: TableStore,
    rules: RulesAndTables | None,
    progress: ProgressCallback | None = None,
) -> None:
    run.records_processed = sum(
        mart.rows_loaded for mart in refresh_marts(store, Discount.AMOUNT, progress)
    )
    with store.draft() as txn:
        if rules:
            validate(run, txn, *rules)
        else:
            validate_warehouse(run, txn)


def governed_refresh(
    store: TableStore,
    rules: RulesAndTables | None = None,
    progress: ProgressCallback | None = None,
) -> Run:
    """Refresh both marts, treating discounts as amounts, and validate in a single logged run.

    If ``rules`` is omitted, the store is validated against its own registry. The marts are committed before the
    rules run and are not rolled back if validation fails.
    """
    with RunLog(store).run(GOVERNED_JOB) as run:
        _refresh_and_validate(run, store, rules, progress)
    return run


def governed_refresh_from_extracts(extracts: Extracts, store: TableStore) -> Run:
    """Load orders and payroll, then run a governed refresh that validates the extracts against their own rules.

    The run is logged before any input is read, so a missing file is also recorded as a failed run.
    """
    with RunLog(store).run(GOVERNED_JOB) as run:
        load_extracts(extracts, store, ORDERS, PAYROLL)
        _refresh_and_validate(run, store, (extracts.rules(), extracts.all_files()))
    return run


def governed_mart_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run a governed refresh from the extracts using their bundled rules. Return the final run record."""
    store = TableStore(spark, target)
    governed_refresh_from_extracts(Extracts(spark, folder), store)
    return RunLog(store).latest_row().drop("started_at", "error_text")


def stored_rule_runner(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate the extracts against their bundled rules in a logged run and return the results.

    Rules run on the raw files, including duplicates. A rule that cannot be executed reports ``records_failed``
    as -1, with the reason in ``error_note``.
    """
    extracts = Extracts(spark, folder)
    store = TableStore(spark, target)
    with RunLog(store).run("Source_Validation") as run, store.draft() as txn:
        results = validate(run, txn, extracts.rules(), extracts.all_files())
    return results.select(
        "rule_id", "rule_name", "severity", "records_failed", "outcome", "error_note"
    )


def warehouse_rule_suite(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load all three systems, validate the warehouse against the standard rules, and return the failure counts."""
    store = TableStore(spark, target)
    load_extracts(Extracts(spark, folder), store, *SYSTEMS.values())
    _, results = check_warehouse(store)
    return results.select("rule_name", "severity", "records_failed")
