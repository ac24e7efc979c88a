"""Runner for registered validation rules. Each rule is a query that returns a single failure count."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.operators.frames import create_literal_df
from starloom.quality.rules import count_failures
from starloom.quality.standard import CRITICAL, STANDARD_RULES
from starloom.runtime.concurrency import run_concurrently
from starloom.runtime.errors import summarize_error
from starloom.runtime.session import create_key_only_session
from starloom.sources.queries import QueryRunner, querying
from starloom.sources.store import Transaction
from starloom.sources.table import Table

log = logging.getLogger(__name__)

VALIDATION_RESULTS = Table(
    "validation_results",
    """run_id bigint NOT NULL, validated_at timestamp_ntz NOT NULL, rule_id bigint NOT NULL, rule_name string,
    severity string, records_checked bigint, records_passed bigint, records_failed bigint NOT NULL,
    outcome string NOT NULL, error_note string""",
)

# Sentinel failure count for a rule that could not be executed.
NOT_EXECUTED = -1

_STANDARD_RULES_BY_LOGIC = {rule.logic: rule for rule in STANDARD_RULES}


@dataclass(frozen=True)
class RuleResult:
    """The result of one rule execution. ``records_checked`` is only available for declarative rules."""

    rule_id: int
    rule_name: str | None
    severity: str | None
    records_failed: int
    records_checked: int | None = None
    error_note: str | None = None

    @property
    def is_critical(self) -> bool:
        return (self.severity or "").lower() == CRITICAL.lower()


def _query_failure_count(run_query: QueryRunner, sql: str | None) -> int:
    """Run a rule's query and return its first value, or 0 if the result is null or empty."""
    if sql is None:
        raise ValueError("the rule has no logic")
    row = run_query(sql).first()
    value = 0 if row is None or row[0] is None else row[0]
    if (
        type(value) not in (int, float, Decimal)
        or not abs(value) < 2**63
        or value != int(value)
    ):
        raise ValueError(f"the rule gave {value!r}, which is not a whole number")
    return int(value)


def _run_single_rule(run_query: QueryRunner, rule: Row) -> list[RuleResult]:
    try:
        failure_count = _query_failure_count(run_query, rule.rule_logic)
        error_note = "the rule gave a negative count" if failure_count < 0 else None
    except Exception as error:
        failure_count, error_note = NOT_EXECUTED, summarize_error(error)
        log.warning("rule %s could not be executed: %s", rule.name, error_note)
    return [
        RuleResult(
            rule.id, rule.name, rule.severity, failure_count, error_note=error_note
        )
    ]


def _run_in_one_pass(
    run_query: QueryRunner, tables: Mapping[str, DataFrame], rules: list[Row]
) -> list[RuleResult]:
    try:
        checked_count, failure_counts = count_failures(
            [_STANDARD_RULES_BY_LOGIC[rule.rule_logic] for rule in rules], tables
        )
    except Exception as error:
        log.warning(
            "a shared pass failed, so its rules run one by one: %s",
            summarize_error(error),
        )
        return [
            result for rule in rules for result in _run_single_rule(run_query, rule)
        ]
    return [
        RuleResult(rule.id, rule.name, rule.severity, failure_count, checked_count)
        for rule, failure_count in zip(rules, failure_counts)
    ]


def run_rules(registry: DataFrame, tables: Mapping[str, DataFrame]) -> list[RuleResult]:
    """Run the registered rules concurrently against the named tables, skipping disabled rules.

    Rules whose SQL matches a standard rule are batched into one pass per table. If a batch fails, its rules are
    retried individually so that a broken rule cannot affect the others. Custom rules mostly use key-only joins
    and run in a session tuned for them.
    """
    spark = registry.sparkSession
    rules_by_scope = defaultdict(list)
    custom_rules = []
    for rule in registry.where("is_active IS NOT FALSE").collect():
        if rule.rule_logic in _STANDARD_RULES_BY_LOGIC:
            rules_by_scope[_STANDARD_RULES_BY_LOGIC[rule.rule_logic].rows].append(rule)
        else:
            custom_rules.append(rule)

    with querying(create_key_only_session(spark), tables) as run_query:
        results = run_concurrently(
            spark,
            *(
                partial(_run_in_one_pass, run_query, tables, rules)
                for rules in rules_by_scope.values()
            ),
            *(partial(_run_single_rule, run_query, rule) for rule in custom_rules),
        )
    return sorted(chain.from_iterable(results), key=lambda result: result.rule_id)


def record_results(
    txn: Transaction, run_id: int, validated_at: datetime, results: list[RuleResult]
) -> DataFrame:
    """Append one row per result to the results table and return those rows as stored."""
    records = [
        {"run_id": run_id, "validated_at": validated_at, **asdict(result)}
        for result in results
    ]
    failure_count = F.col("records_failed")
    results_df = create_literal_df(
        txn.spark, records, VALIDATION_RESULTS.ddl
    ).withColumns(
        {
            "records_passed": F.col("records_checked") - failure_count,
            "outcome": F.when(failure_count > 0, "failed")
            .when(failure_count == 0, "passed")
            .otherwise("error"),
        }
    )
    return txn.append(VALIDATION_RESULTS, results_df)
