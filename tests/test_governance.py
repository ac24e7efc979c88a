import duckdb
import pytest
from pyspark.errors import AnalysisException

from starloom.governance import metrics
from starloom.governance.gate import (
    SALES_QUARANTINE,
    VALIDATED_SALES,
    flag_invalid_sales,
    gated_mart_publish,
    publish_if_valid,
)
from starloom.governance.runs import FAILED, RUNNING, SUCCESS, RunLog
from starloom.governance.validation import (
    PASSED_NOTE,
    governed_mart_run,
    governed_refresh,
    stored_rule_runner,
)
from starloom.marts.finance import finance_mart_amount_discount
from starloom.marts.sales import sales_mart_amount_discount
from starloom.marts.tables import FINANCE_MONTHLY, SALES_MONTHLY
from starloom.quality.registry import VALIDATION_RULES
from starloom.quality.runner import VALIDATION_RESULTS
from starloom.sources.extracts import Extracts
from starloom.sources.systems import ORDERS
from starloom.warehouse.loads import load_extracts
from tests.support.compare import assert_rows, query_duckdb
from tests.support.extracts import header, order_line, member

MEMBERS = [
    member("product", 1),
    member("employee", 1),
    member("customer", 1, code="ab"),
]
HEADER = header(1, 1, "2024-01-05", employee_id=1, customer_code="AB ")


@pytest.fixture
def warehouse(spark, extracts, store):
    folder = extracts(
        order_master=MEMBERS, order_header=[HEADER], order_detail=[order_line(1, 1)]
    )
    load_extracts(Extracts(spark, folder), store, ORDERS)
    return store


def _rules(spark, *severities_and_logic: tuple):
    rules = [
        (rule_id, f"rule {rule_id}", None, None, *rule, True)
        for rule_id, rule in enumerate(severities_and_logic)
    ]
    return spark.createDataFrame(rules, VALIDATION_RULES.ddl), {}


def _counts_by_duckdb(folder: str) -> list[tuple]:
    """Run each active rule from the extracts in DuckDB and return its ID, severity and failure count."""
    rules_query = (
        "FROM reference_list WHERE collection = 'rule' AND is_active IS NOT FALSE"
    )
    counts = []
    for rule in query_duckdb(folder, rules_query).to_pylist():
        try:
            values = (
                query_duckdb(folder, rule["rule_logic"] or "no text")
                .column(0)
                .to_pylist()
            )
        except duckdb.Error:
            values = [-1]
        counts.append(
            (rule["id"], rule["severity"], int(values[0] or 0) if values else 0)
        )
    return counts


def test_run_is_logged_at_start_and_finalized_even_on_interrupt(store):
    log = RunLog(store)
    assert log.runs().isEmpty()
    with log.run("first"):
        assert_rows(
            log.runs().select("run_id", "status", "duration_seconds"),
            [(1, RUNNING, None)],
        )
    with pytest.raises(KeyboardInterrupt), log.run("second"):
        raise KeyboardInterrupt("stopped by hand\nwith details")
    expected = [(1, SUCCESS, None), (2, FAILED, "Unhandled ETL error: stopped by hand")]
    assert_rows(log.runs().select("run_id", "status", "notes"), expected)


def test_only_critical_failures_fail_run_and_marts_stay_published(spark, warehouse):
    lenient_rules = _rules(
        spark,
        ("Warning", "SELECT 5"),
        (None, "SELECT 1"),
        ("Critical", "SELECT broken"),
    )
    passed_run = governed_refresh(warehouse, rules=lenient_rules)
    assert (
        passed_run.status,
        passed_run.records_processed,
        passed_run.records_rejected,
    ) == (SUCCESS, 2, 6)
    assert passed_run.notes == PASSED_NOTE

    strict_rules = _rules(
        spark, ("Warning", "SELECT 5"), (None, "SELECT 0"), ("CRITICAL", "SELECT 2")
    )
    failed_run = governed_refresh(warehouse, rules=strict_rules)
    assert (failed_run.status, failed_run.records_rejected) == (FAILED, 7)
    assert (
        failed_run.notes
        == "ETL completed but 2 critical validation failures were detected."
    )
    assert warehouse.read(SALES_MONTHLY).count() == 1
    assert_rows(
        warehouse.read(VALIDATION_RESULTS).groupBy("run_id").count(), [(1, 3), (2, 3)]
    )

    summary = metrics.run_summary(metrics.build_event_log(warehouse), strict_rules[0])
    assert_rows(
        summary.select("status", "records_rejected", "rule_errors"),
        [(SUCCESS, 6, 1), (FAILED, 7, 0)],
    )


def test_failure_between_mart_builds_publishes_neither_mart(spark, warehouse):
    def fail_after_build(mart):
        raise RuntimeError(f"stop after {mart.name}")

    with pytest.raises(RuntimeError, match="stop after sales_monthly"):
        governed_refresh(warehouse, rules=_rules(spark), progress=fail_after_build)
    assert not {SALES_MONTHLY.name, FINANCE_MONTHLY.name} & set(
        warehouse.snapshot().table_names()
    )

    governed_refresh(warehouse, rules=_rules(spark))
    expected = [(1, FAILED, 0), (2, SUCCESS, 2)]
    assert_rows(
        RunLog(warehouse).runs().select("run_id", "status", "records_processed"),
        expected,
    )
    summary = metrics.run_summary(metrics.build_event_log(warehouse), _rules(spark)[0])
    assert_rows(summary.select("run_id", "status", "records_processed"), expected)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_stored_rule_failure_counts_match_duckdb(spark, request, data):
    folder = request.getfixturevalue(data)
    results = stored_rule_runner(spark, folder)
    assert_rows(
        results.select("rule_id", "severity", "records_failed"),
        _counts_by_duckdb(folder),
    )
    outcomes = results.selectExpr(
        "sign(records_failed)", "outcome", "error_note IS NOT NULL"
    ).collect()
    assert set(outcomes) <= {
        (1, "failed", False),
        (0, "passed", False),
        (-1, "error", True),
    }


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_governed_run_reports_total_mart_rows_and_rule_failures(spark, request, data):
    folder = request.getfixturevalue(data)
    failures = [
        (severity or "", count)
        for _, severity, count in _counts_by_duckdb(folder)
        if count > 0
    ]
    mart_builders = (sales_mart_amount_discount, finance_mart_amount_discount)

    (run,) = governed_mart_run(spark, folder).collect()
    assert run.records_processed == sum(
        build_mart(spark, folder).count() for build_mart in mart_builders
    )
    assert run.records_rejected == sum(count for _, count in failures)
    assert run.status == (
        FAILED
        if any(severity.lower() == "critical" for severity, _ in failures)
        else SUCCESS
    )


def test_quality_gate_quarantines_invalid_lines_or_blocks_publish(
    spark, extracts, store
):
    lines = [
        order_line(1, 1),
        order_line(1, 1, quantity=-1),
        order_line(1, 404, "-1.00"),
    ]
    folder = extracts(order_master=MEMBERS, order_header=[HEADER], order_detail=lines)
    flagged_df = flag_invalid_sales(Extracts(spark, folder).orders)

    assert publish_if_valid(store, flagged_df, quarantine=True).status == SUCCESS
    assert publish_if_valid(store, flagged_df, quarantine=False).status == FAILED
    assert_rows(store.read(VALIDATED_SALES), [(1, 2024, 1, 1, 10, 1, 1)])
    assert_rows(
        store.read(SALES_QUARANTINE).select("product_id", "broken_rules"),
        [
            (1, ("FactSales_Positive_Values",)),
            (404, ("FactSales_Dimension_Integrity", "FactSales_Positive_Values")),
        ],
    )

    assert (
        publish_if_valid(store, flagged_df.where("NOT is_bad"), quarantine=False).status
        == SUCCESS
    )
    assert_rows(store.read(VALIDATED_SALES).select("run_id"), [(3,)])


@pytest.mark.parametrize(("quantity", "publisher"), [(1, 2), (-1, 1)])
def test_gated_publish_run_numbers_ignore_previous_runs_on_target(
    spark, extracts, store, quantity, publisher
):
    folder = extracts(
        order_master=MEMBERS,
        order_header=[HEADER],
        order_detail=[order_line(1, 1), order_line(1, 1, "1", quantity)],
    )
    for _ in range(2):
        assert_rows(
            gated_mart_publish(spark, folder, store.root).select("published_by_run"),
            [(publisher,)],
        )


def test_missing_input_logs_single_failed_run(spark, store, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        governed_mart_run(spark, str(tmp_path / "nowhere"), store.root)
    assert_rows(RunLog(store).runs().select("run_id", "status"), [(1, FAILED)])
