"""Data-quality gate that publishes the sales mart only from lines that pass the critical sales rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import any_of, matching_labels
from starloom.functions.money import cents, line_revenue
from starloom.governance.runs import Run, RunLog
from starloom.quality.findings import sales_rule_violations, flag_sales_lines
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import Source
from starloom.sources.table import Table

# ``published_by_run`` is the job's 1-based attempt number; ``run_id`` identifies that run in the store's run log.
VALIDATED_SALES = Table(
    "validated_sales_monthly",
    """product_id bigint NOT NULL, year int NOT NULL, month int NOT NULL, line_count bigint NOT NULL,
    total_revenue decimal(18,2) NOT NULL, published_by_run int NOT NULL, run_id bigint NOT NULL""",
)
SALES_QUARANTINE = Table(
    "sales_quarantine",
    """run_id bigint NOT NULL, order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int,
    discount decimal(6,4), broken_rules array<string> NOT NULL""",
)


def flag_invalid_sales(orders: Source) -> DataFrame:
    """Flag invalid sales lines with ``is_bad``, materializing them so validation and publishing see the same data."""
    lines = flag_sales_lines(orders).withColumn(
        "is_bad", any_of(sales_rule_violations().values())
    )
    return materialize(lines, "checked-sales")


def _publish(store: TableStore, lines: DataFrame, run_id: int, attempt: int) -> None:
    violated_rules = matching_labels(sales_rule_violations())
    invalid_lines = lines.where("is_bad").withColumns(
        {"run_id": F.lit(run_id), "broken_rules": violated_rules}
    )
    mart = (
        lines.where("NOT is_bad")
        .groupBy("product_id", "year", "month")
        .agg(
            F.count("*").alias("line_count"),
            cents(F.sum(line_revenue())).alias("total_revenue"),
        )
        .withColumns({"published_by_run": F.lit(attempt), "run_id": F.lit(run_id)})
    )
    with store.draft() as draft:
        run_concurrently(
            store.spark,
            lambda: draft.replace(SALES_QUARANTINE, invalid_lines),
            lambda: draft.replace(VALIDATED_SALES, mart),
        )


def publish_if_valid(
    store: TableStore, lines: DataFrame, quarantine: bool, attempt: int = 1
) -> Run:
    """Publish the mart from the output of :func:`flag_invalid_sales` in a logged run.

    If ``quarantine`` is true, invalid lines are quarantined and the rest are published. Otherwise, any invalid line
    fails the run and the published mart is left unchanged.
    """
    with RunLog(store).run("Gated_Sales_Mart") as run:
        total_count, run.records_rejected = lines.agg(
            F.count("*"), F.count_if("is_bad")
        ).first()
        if run.records_rejected and not quarantine:
            run.abort(
                f"Nothing was published: {run.records_rejected} lines break critical rules."
            )
        else:
            _publish(store, lines, run.run_id, attempt)
            run.records_processed = total_count - run.records_rejected
    return run


def gated_mart_publish(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the mart with invalid lines quarantined, then attempt a strict publish. Return the published mart."""
    store = TableStore(spark, target)
    lines = flag_invalid_sales(Extracts(spark, source_dir).orders)
    publish_if_valid(store, lines, quarantine=True)
    publish_if_valid(store, lines, quarantine=False, attempt=2)
    return store.read(VALIDATED_SALES).drop("run_id")
