"""Governance dashboard metrics computed from an event log of job runs.

The log may contain duplicate or out-of-order events, and a run's start or finish event may be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns, sum_columns, total
from starloom.functions.dates import to_month_index, seconds_between, year_and_month
from starloom.functions.text import folded
from starloom.governance.runs import FAILED, RUNNING, SUCCESS, RunLog
from starloom.operators.frames import union_labelled
from starloom.operators.lookups import lookup
from starloom.operators.quantiles import with_median_values
from starloom.quality.runner import VALIDATION_RESULTS
from starloom.quality.standard import CRITICAL
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.table import Table

RUN_SUMMARY = Table(
    "etl_run_summary",
    """run_id bigint NOT NULL, job_name string, started_at timestamp_ntz, status string NOT NULL,
    duration_seconds bigint, records_processed bigint, records_rejected bigint NOT NULL,
    critical_failures bigint NOT NULL, rule_errors bigint NOT NULL""",
)


def build_event_log(store: TableStore) -> DataFrame:
    """Convert the store's runs and rule results to an event log, so the same metrics can be computed for them."""
    runs = RunLog(store).runs()
    ended_at = F.timestamp_add("SECOND", "duration_seconds", "started_at").alias(
        "event_time"
    )
    events_by_type = {
        "start": runs.selectExpr("run_id", "started_at AS event_time", "job_name"),
        "result": store.read(VALIDATION_RESULTS).selectExpr(
            "run_id",
            "validated_at AS event_time",
            "rule_id",
            "records_checked",
            "records_failed",
        ),
        "finish": runs.where(F.col("status") != RUNNING).select(
            "run_id", ended_at, "records_processed", "error_text"
        ),
    }
    return union_labelled("event_type", events_by_type).withColumn(
        "event_id", F.xxhash64("run_id", "event_type", "rule_id")
    )


def _aggregate_runs(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate events to one row per run, using its earliest start and latest finish, plus any extra aggregates."""

    def build_event_struct(event_type: str, *columns: str) -> Column:
        return F.when(
            F.col("event_type") == event_type,
            F.struct("event_time", "event_id", *columns),
        )

    runs = events.groupBy("run_id").agg(
        F.min(build_event_struct("start", "job_name")).alias("start"),
        F.max(build_event_struct("finish", "crashed", "records_processed")).alias(
            "finish"
        ),
        *alias_columns(**aggregates),
    )
    return runs.select(
        "run_id",
        "start.job_name",
        F.col("start.event_time").alias("started_at"),
        "finish.crashed",
        "finish.records_processed",
        seconds_between("start.event_time", "finish.event_time").alias(
            "duration_seconds"
        ),
        *aggregates,
    )


def _replace_errors_with_flag(events: DataFrame) -> DataFrame:
    """Replace ``error_text`` with a ``crashed`` flag to avoid shuffling long error messages."""
    return events.withColumn("crashed", F.isnotnull("error_text")).drop("error_text")


def _get_rule_executions(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated 'result' events, with null failure counts set to 0."""
    results = events.where("event_type = 'result'").fillna({"records_failed": 0})
    return results.select(
        "event_id", "event_time", "rule_id", "records_failed", *columns
    ).distinct()


def run_summary(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize each run's status, duration and totals. A crash or any critical violation fails a finished run."""
    severities = rules.select("id", F.lower("severity") == CRITICAL.lower()).toDF(
        "rule_id", "is_critical"
    )
    deduplicated_events = (
        _replace_errors_with_flag(events).drop("records_checked").distinct()
    )
    failed_count = F.when(F.col("event_type") == "result", F.col("records_failed"))
    rejected_count = F.when(failed_count > 0, failed_count)
    runs = _aggregate_runs(
        lookup(deduplicated_events, severities, "rule_id"),
        records_rejected=total(rejected_count),
        critical_failures=total(F.when(F.col("is_critical"), rejected_count)),
        rule_errors=F.count_if(failed_count < 0),
    )
    has_failed = F.col("crashed") | (F.col("critical_failures") > 0)
    return runs.withColumn(
        "status",
        F.when(F.isnull("crashed"), RUNNING)
        .when(has_failed, FAILED)
        .otherwise(SUCCESS),
    )


def job_health(events: DataFrame) -> DataFrame:
    """Count started, unfinished and crashed runs per job and month, with duration statistics for completed runs."""
    runs = _aggregate_runs(
        _replace_errors_with_flag(events.where("event_type IN ('start', 'finish')"))
    )
    duration_seconds = F.when(~F.col("crashed"), F.col("duration_seconds")).alias(
        "seconds"
    )
    histogram = (
        runs.where("started_at IS NOT NULL")
        .groupBy("job_name", *year_and_month("started_at"), duration_seconds)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.isnull("crashed")).alias("unfinished"),
            F.count_if("crashed").alias("crashed"),
        )
    )
    group_cols = ["job_name", "year", "month"]
    return (
        with_median_values(histogram, group_cols, "seconds", "runs")
        .groupBy(*group_cols)
        .agg(
            *sum_columns("runs", "unfinished", "crashed"),
            F.avg("middle").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def rule_scorecard(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute executions, failures, errors, pass rate and latest failure count for every registered rule."""
    failed_count = F.col("records_failed")
    checked_count = F.col("records_checked")
    has_valid_counts = (checked_count > 0) & (failed_count >= 0)
    rule_metrics = (
        _get_rule_executions(events, "records_checked")
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("executions"),
            F.count_if(failed_count > 0).alias("failed_executions"),
            F.count_if(failed_count < 0).alias("errors"),
            F.sum(F.when(failed_count > 0, failed_count)).alias("total_failed"),
            (
                1
                - F.sum(F.when(has_valid_counts, failed_count))
                / F.sum(F.when(has_valid_counts, checked_count))
            ).alias("pass_rate"),
            F.max_by(failed_count, F.struct("event_time", "event_id")).alias(
                "last_failed"
            ),
        )
    )
    scorecard = rules.selectExpr("id AS rule_id", "name AS rule_name").join(
        rule_metrics, "rule_id", "left"
    )
    return scorecard.fillna(
        0, ["executions", "failed_executions", "errors", "total_failed"]
    )


def quality_trend(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate monthly rule executions and failures by category and severity, with month-over-month change."""
    group_cols = ["rule_category", "severity"]
    rule_attributes = rules.select("id", *map(folded, group_cols)).toDF(
        "rule_id", *group_cols
    )
    failed_count = F.col("records_failed")
    previous_month_window = (
        Window.partitionBy(*group_cols)
        .orderBy(to_month_index(F.col("year"), F.col("month")))
        .rangeBetween(-1, -1)
    )
    return (
        lookup(_get_rule_executions(events, "run_id"), rule_attributes, "rule_id")
        .groupBy(*year_and_month("event_time"), *group_cols)
        .agg(
            F.count("*").alias("executions"),
            F.count_distinct(F.when(failed_count > 0, F.col("run_id"))).alias(
                "runs_affected"
            ),
            F.count_if(failed_count < 0).alias("errors"),
            total(F.when(failed_count > 0, failed_count)).alias("total_failed"),
        )
        .withColumn(
            "failed_change",
            F.col("total_failed") - F.max("total_failed").over(previous_month_window),
        )
    )


def etl_run_summary(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the current summary of every run in the run log extract."""
    extracts = Extracts(spark, source_dir)
    return TableStore(spark, target).replace(
        RUN_SUMMARY, run_summary(extracts.file("run_log"), extracts.rules())
    )


def etl_job_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report crashes, unfinished runs and durations per job and month from the run log extract."""
    return job_health(Extracts(spark, source_dir).file("run_log"))


def metrics_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the scorecard for every registered rule from the run log extract."""
    extracts = Extracts(spark, source_dir)
    return rule_scorecard(extracts.file("run_log"), extracts.rules())


def metrics_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly data-quality metrics by rule category and severity from the run log extract."""
    extracts = Extracts(spark, source_dir)
    return quality_trend(extracts.file("run_log"), extracts.rules())
