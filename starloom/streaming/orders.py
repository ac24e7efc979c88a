"""Streaming jobs for the order source. Late-arriving data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import any_of, matching_labels, sum_columns
from starloom.functions.dates import year_and_month
from starloom.incremental.orders import upsert_headers, compute_order_deltas
from starloom.incremental.sales import RUNNING_SALES, apply_line_deltas
from starloom.operators.lookups import flag_unknown, lookup, filter_by_key_range
from starloom.operators.merge import merge_into
from starloom.operators.skew import HotKeyProfile
from starloom.quality.findings import has_negative_value
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.scratch import spooled
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import FILE_TABLES, Source
from starloom.sources.table import Table
from starloom.sources.views import get_dated_orders
from starloom.streaming.feeds import Inbox

ORDER_COUNTS = Table(
    "monthly_order_counts",
    "employee_id bigint, year int, month int, order_count bigint NOT NULL",
    slice_by="year",
)
CLEAN_LINES = Table("clean_lines", FILE_TABLES["order_detail"].ddl)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    f"{FILE_TABLES['order_detail'].ddl}, broken_rules array<string> NOT NULL",
)
DAILY_LINE_QUALITY = Table(
    "daily_line_quality",
    """load_day date NOT NULL, records_checked bigint, no_header bigint, no_product bigint, negative_value bigint,
    records_passed bigint""",
    slice_by="year(load_day)",
)

_ORDER_COUNT_KEYS = ("employee_id", "year", "month")
_LINE_RULES = ("no_header", "no_product", "negative_value")


def _get_headers_for_lines(lines: DataFrame, orders: Source) -> DataFrame:
    """Return only the order headers referenced by ``lines``, so that cost scales with the batch size."""
    headers = filter_by_key_range(orders["order_header"], lines, "order_id")
    return lookup(
        headers,
        lines.select("order_id").distinct(),
        "order_id",
        "left_semi",
        origin=headers,
    )


def stream_sales_mart(
    inbox: Inbox, store: TableStore, orders: Source
) -> StreamingQuery:
    """Incrementally update the running sales mart from order lines that match a known order and product."""

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        dated_lines = lookup(
            lines,
            get_dated_orders(_get_headers_for_lines(lines, orders)),
            "order_id",
            "inner",
            origin=lines,
        )
        apply_line_deltas(
            txn, dated_lines.withColumn("sign", F.lit(1)), orders["product"]
        )

    return inbox.maintain(
        store,
        f"streamed_{RUNNING_SALES.name}",
        inbox.stream("order_detail"),
        apply_batch,
    )


def _aggregate_by_employee_month(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(*_ORDER_COUNT_KEYS)
        .agg(*sum_columns("order_count"))
        .where("order_count <> 0")
    )


def stream_order_counts(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Incrementally update monthly order counts per employee, reassigning orders whose headers are corrected."""

    def apply_batch(txn: Transaction, headers: DataFrame) -> None:
        order_deltas = compute_order_deltas(
            txn, headers, "employee_id", *year_and_month("order_date")
        )
        count_deltas = order_deltas.withColumnRenamed("sign", "order_count")
        run_concurrently(
            store.spark,
            lambda: merge_into(
                txn,
                ORDER_COUNTS,
                count_deltas,
                _ORDER_COUNT_KEYS,
                _aggregate_by_employee_month,
            ),
            lambda: upsert_headers(txn, headers),
        )

    return inbox.maintain(
        store, ORDER_COUNTS.name, inbox.stream("order_header"), apply_batch
    )


def validate_lines(lines: DataFrame, orders: Source) -> DataFrame:
    """Add a violation flag for each rule, and a ``passed`` flag for order lines with no violations."""
    known_order_ids = (
        _get_headers_for_lines(lines, orders).select("order_id").distinct()
    )
    hot_key_profile = HotKeyProfile(lines, "order_id", "product_id")
    return (
        lines.transform(
            flag_unknown,
            "no_header",
            "order_id",
            known_order_ids,
            "order_id",
            origin=hot_key_profile,
        )
        .transform(
            flag_unknown,
            "no_product",
            "product_id",
            orders["product"],
            origin=hot_key_profile,
        )
        .withColumn("negative_value", has_negative_value())
        .withColumn("passed", ~any_of(_LINE_RULES))
    )


def _aggregate_by_load_day(figures: DataFrame) -> DataFrame:
    counts = (
        F.sum(F.col(name).cast("bigint")).alias(name)
        for name in DAILY_LINE_QUALITY.columns[1:]
    )
    return figures.groupBy("load_day").agg(*counts)


def stream_rule_monitor(
    inbox: Inbox, store: TableStore, orders: Source
) -> StreamingQuery:
    """Route incoming order lines to the clean or quarantine table and update daily rule violation counts."""

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        with spooled(
            store.spark, validate_lines(lines, orders), "checked-lines"
        ) as validated_lines:
            violated_rules = matching_labels({rule: rule for rule in _LINE_RULES})
            invalid_lines = validated_lines.where("NOT passed").withColumn(
                "broken_rules", violated_rules
            )
            metrics_df = validated_lines.selectExpr(
                "date(loaded_at) AS load_day",
                "1 AS records_checked",
                *_LINE_RULES,
                "passed AS records_passed",
            )
            run_concurrently(
                store.spark,
                lambda: txn.append(CLEAN_LINES, validated_lines.where("passed")),
                lambda: txn.append(QUARANTINED_LINES, invalid_lines),
                lambda: merge_into(
                    txn,
                    DAILY_LINE_QUALITY,
                    metrics_df,
                    ["load_day"],
                    _aggregate_by_load_day,
                ),
            )

    return inbox.maintain(
        store, DAILY_LINE_QUALITY.name, inbox.stream("order_detail"), apply_batch
    )
