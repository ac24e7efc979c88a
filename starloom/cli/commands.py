"""CLI command handlers. The first line of a command's docstring is its help text.

Each command prints a short report and then raises :class:`CommandFailed` if the job did not succeed.
"""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import Discount
from starloom.governance.metrics import build_event_log
from starloom.governance.runs import FAILED, Run, RunLog
from starloom.governance.validation import (
    check_warehouse,
    governed_refresh,
    governed_refresh_from_extracts,
)
from starloom.incremental import sales as running_sales
from starloom.landing.copy import CopyResult, copy_system, copy_tables
from starloom.landing.increments import extract_new_rows
from starloom.marts import refresh
from starloom.operators.merge import read_current_tables
from starloom.plans.catalogue import BUILDS, REPORTS
from starloom.plans.end_to_end import EndToEndRun
from starloom.plans.serving import refresh_and_publish
from starloom.quality import registry
from starloom.reports.dashboards import publish_dashboards
from starloom.sources.catalog import publish_views
from starloom.sources.documents import CopiedSystem, open_document_store
from starloom.sources.extracts import Extracts
from starloom.sources.live import CatalogDatabase, JdbcDatabase
from starloom.sources.queries import querying
from starloom.sources.serving import catalog_sink, export_tables, jdbc_sink
from starloom.sources.store import TableStore
from starloom.sources.systems import ORDERS, RENTAL, SYSTEMS, Source, SourceSystem
from starloom.stars import checks
from starloom.stars import load as stars
from starloom.streaming import orders, rentals
from starloom.streaming.feeds import Inbox
from starloom.warehouse import loads, placeholders, relink

STREAMS = {
    "store-revenue": lambda source, store, extracts: rentals.stream_store_revenue(
        source, store, extracts.rental
    ),
    "rental-fact": lambda source, store, extracts: rentals.stream_rental_fact(
        source, store
    ),
    "sales-mart": lambda source, store, extracts: orders.stream_sales_mart(
        source, store, extracts.orders
    ),
    "order-counts": lambda source, store, extracts: orders.stream_order_counts(
        source, store
    ),
    "rule-monitor": lambda source, store, extracts: orders.stream_rule_monitor(
        source, store, extracts.orders
    ),
}


class CommandFailed(RuntimeError):
    """Raised when a command runs to completion but a scheduler should treat it as failed."""


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _print_runs(runs: Iterable[Run]) -> None:
    for run in runs:
        print(
            f"run {run.run_id} of {run.job_name}: {run.status} after {run.duration_seconds} s,"
            f" {run.records_processed} records processed, {run.records_rejected} rejected"
        )
        if run.status == FAILED:
            raise CommandFailed(run.notes)
        if run.notes:
            print(f"  {run.notes}")


def _report_copy_result(
    result: CopyResult, args: Namespace, report_df: DataFrame | None = None
) -> None:
    _output_result(
        (result.report() if report_df is None else report_df).orderBy("table_name"),
        args,
    )
    if result.failed:
        raise CommandFailed(
            "; ".join(f"{name}: {error}" for name, error in result.failed.items())
        )


def _sources(
    spark: SparkSession, args: Namespace, systems: Iterable[SourceSystem]
) -> dict[SourceSystem, Source]:
    if args.documents:
        return {
            system: CopiedSystem.in_landing_zone(spark, args.documents, system)
            for system in systems
        }
    extracts = Extracts(spark, args.source)
    return {system: extracts.source(system) for system in systems}


def _load_jdbc_options(args: Namespace) -> dict[str, str]:
    return json.loads(Path(args.jdbc_options).read_text())


def copy(spark: SparkSession, args: Namespace) -> None:
    """Copy one system's extracts into its document collections in a landing zone."""
    _report_copy_result(
        copy_system(
            Extracts(spark, args.source), SYSTEMS[args.system], args.target, args.expect
        ),
        args,
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract every base table of a live database into document collections, in full or incrementally."""
    if args.jdbc_options:
        database = JdbcDatabase(
            spark, _load_jdbc_options(args), args.database, args.connections
        )
    else:
        database = CatalogDatabase(spark, args.database)
    store = open_document_store(spark, args.target, args.name or args.database)
    if args.new_by:
        increment = extract_new_rows(
            database, store, args.new_by, cut_to_day=database if args.cut_to_day else ()
        )
        _report_copy_result(increment.outcome, args, increment.report())
    else:
        _report_copy_result(
            copy_tables(database, store, keep_time_of_day=not args.cut_to_day), args
        )


def load_stars(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three star schemas from the rental source."""
    rental_source = _sources(spark, args, [RENTAL])[RENTAL]
    store = TableStore(spark, args.target)
    if args.strict:
        _print_runs([checks.load_stars_strictly(rental_source, store)])
    else:
        stars.load_stars(rental_source, store)
    _output_result(
        stars.get_star_table_stats(store.snapshot()).orderBy("table_name"), args
    )


def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Replace the given systems' rows in the conformed warehouse."""
    systems = [SYSTEMS[label] for label in args.systems]
    warehouse = loads.load_warehouse(
        TableStore(spark, args.target), _sources(spark, args, systems)
    )
    _output_result(
        warehouse.read(loads.LOAD_REPORT).orderBy("source_system", "table_name"), args
    )


def load_orders(spark: SparkSession, args: Namespace) -> None:
    """Load either the sales, with placeholder dimension members, or their late-arriving master data."""
    load = (
        placeholders.load_sales_first
        if args.part == "sales"
        else placeholders.load_master_data
    )
    warehouse = load(
        TableStore(spark, args.target), _sources(spark, args, [ORDERS])[ORDERS]
    )
    _output_result(
        placeholders.member_states(warehouse)
        .groupBy("dimension", "state")
        .count()
        .sort("dimension", "state"),
        args,
    )


def relink_payroll(spark: SparkSession, args: Namespace) -> None:
    """Repair the payroll facts' foreign keys after an employee reload and quarantine orphaned rows."""
    links = relink.payroll_links(relink.relink_payroll(TableStore(spark, args.target)))
    _output_result(
        links.groupBy("fact", "status").count().orderBy("fact", "status"), args
    )


def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the sales and finance marts, loading the warehouse first if a source is given."""
    store = TableStore(spark, args.target)
    if args.source or args.documents:
        loads.load_warehouse(store, _sources(spark, args, SYSTEMS.values()))
    refreshed = refresh.refresh_marts(store, Discount(args.discount))
    for mart in refreshed:
        print(
            f"{mart.table.name}: {mart.rows_removed} rows removed, {mart.rows_loaded} loaded"
        )
    _output_result(refresh.preview_marts(store, refreshed), args)


def governed_run(spark: SparkSession, args: Namespace) -> None:
    """Refresh both marts and execute the validation rules in one logged run that fails on critical violations."""
    store = TableStore(spark, args.target)
    if args.source:
        _print_runs(
            [governed_refresh_from_extracts(Extracts(spark, args.source), store)]
        )
    else:
        _print_runs([governed_refresh(store)])


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the warehouse against its registered rules in a logged run that fails on critical violations."""
    run, results = check_warehouse(TableStore(spark, args.target))
    _output_result(results.drop("run_id", "validated_at").orderBy("rule_id"), args)
    _print_runs([run])


def add_rule(spark: SparkSession, args: Namespace) -> None:
    """Add a rule to the warehouse's registry."""
    rule = registry.StoredRule(
        args.name, args.logic, args.severity, args.category, args.description
    )
    with TableStore(spark, args.target).draft() as draft:
        registry.register_standard_rules(draft)
        if not registry.register_rules(draft, [rule]):
            raise CommandFailed(f"the registry already has a rule {args.name}")


def switch_rule(spark: SparkSession, args: Namespace) -> None:
    """Enable or disable a rule in the warehouse's registry."""
    with TableStore(spark, args.target).draft() as draft:
        registry.register_standard_rules(draft)
        registry.set_rule_active(draft, args.name, args.state == "on")


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run every stage from ingestion to validation, or resume an incomplete run."""
    _print_runs(
        EndToEndRun(Extracts(spark, args.source), args.target).proceed(args.stop_after)
    )


def apply_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a numbered delivery of order headers and lines into the incremental sales mart, exactly once."""
    batch = Extracts(spark, args.delivery).orders
    store = TableStore(spark, args.target)
    products = Extracts(spark, args.source).orders["product"]
    previous_snapshot = store.snapshot()
    if running_sales.apply_delivery(
        store, args.number, batch["order_header"], batch["order_detail"], products
    ):
        _output_result(
            running_sales.compare_monthly_revenue(previous_snapshot, store.snapshot())
            .groupBy("change")
            .count()
            .orderBy("change"),
            args,
        )
    else:
        print(f"delivery {args.number} was applied before")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from files arriving in the inbox directory."""
    source = Inbox(spark, args.inbox, args.files_per_batch, args.every)
    STREAMS[args.job](
        source, TableStore(spark, args.target), Extracts(spark, args.source)
    ).awaitTermination()


def dashboards(spark: SparkSession, args: Namespace) -> None:
    """Publish dashboard measures for a warehouse, its marts and its run history."""
    store = TableStore(spark, args.target)
    measures = publish_dashboards(
        store, build_event_log(store), store.read(registry.VALIDATION_RULES)
    )
    _output_result(
        measures.groupBy("dashboard", "dimension")
        .count()
        .orderBy("dashboard", "dimension"),
        args,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute the named report from a directory of extracts."""
    _output_result(REPORTS[args.name](spark, args.source), args)


def build(spark: SparkSession, args: Namespace) -> None:
    """Run the named job to publish tables directly from a directory of extracts."""
    _output_result(BUILDS[args.name](spark, args.source, args.target), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the published tables."""
    with querying(
        spark, read_current_tables(TableStore(spark, args.target).snapshot())
    ) as run_query:
        _output_result(run_query(args.text), args)


def runs(spark: SparkSession, args: Namespace) -> None:
    """Show the logged runs, latest first."""
    _output_result(
        RunLog(TableStore(spark, args.target))
        .runs()
        .drop("error_text")
        .orderBy(F.desc("run_id")),
        args,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Register every table as a catalog view without copying data; load and refresh first if a source is given."""
    store = TableStore(spark, args.target)
    if args.source or args.documents:
        view_names = refresh_and_publish(
            store, _sources(spark, args, SYSTEMS.values()), args.database
        )
    else:
        view_names = publish_views(store.snapshot(), args.database)
    print(*view_names, sep="\n")


def export(spark: SparkSession, args: Namespace) -> None:
    """Export published tables to a database for BI tools, overwriting tables with the same name."""
    if args.jdbc_options:
        sink = jdbc_sink(_load_jdbc_options(args), args.database, args.connections)
    else:
        sink = catalog_sink(args.database)
    print(
        *export_tables(TableStore(spark, args.target).snapshot(), sink, args.tables),
        sep="\n",
    )


def unlisted(spark: SparkSession, args: Namespace) -> None:
    """List directories no longer referenced by any published table, for a retention job to remove."""
    print(*TableStore(spark, args.target).unlisted_folders(), sep="\n")
