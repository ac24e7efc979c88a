"""Validation rule registry for a table store. Newly registered rules run without code changes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import functions as F

from starloom.operators.frames import create_literal_df
from starloom.quality.standard import STANDARD_RULES, WARNING
from starloom.runtime.errors import NotFound
from starloom.sources.store import Transaction
from starloom.sources.table import Table

VALIDATION_RULES = Table(
    "validation_rules",
    """id bigint NOT NULL, name string, description string, rule_category string, severity string,
    rule_logic string, is_active boolean""",
)


@dataclass(frozen=True)
class StoredRule:
    """A rule whose ``rule_logic`` is a SQL query over the store's tables that returns a single failure count."""

    name: str
    rule_logic: str
    severity: str = WARNING
    rule_category: str | None = None
    description: str | None = None
    is_active: bool = True


def _get_rule_names_by_id(txn: Transaction) -> dict[int, str]:
    return dict(txn.read(VALIDATION_RULES).select("id", "name").collect())


def register_rules(txn: Transaction, rules: Iterable[StoredRule]) -> list[str]:
    """Insert rules whose names are not yet registered, assigning sequential ids, and return their names."""
    names_by_id = _get_rule_names_by_id(txn)
    new_rules = [rule for rule in rules if rule.name not in names_by_id.values()]
    if new_rules:
        rules_with_ids = enumerate(new_rules, start=max(names_by_id, default=0) + 1)
        records = [{"id": rule_id, **asdict(rule)} for rule_id, rule in rules_with_ids]
        txn.append(
            VALIDATION_RULES,
            create_literal_df(txn.spark, records, VALIDATION_RULES.ddl),
        )
    return [rule.name for rule in new_rules]


def register_standard_rules(txn: Transaction) -> list[str]:
    """Register any missing standard rules. Disabled rules stay disabled."""
    return register_rules(
        txn,
        (
            StoredRule(
                rule.name, rule.logic, rule.severity, rule.category, rule.description
            )
            for rule in STANDARD_RULES
        ),
    )


def set_rule_active(txn: Transaction, name: str, is_active: bool) -> None:
    """Enable or disable a registered rule. Its id is preserved, so earlier results stay linked to it."""
    if name not in _get_rule_names_by_id(txn).values():
        raise NotFound(f"the registry has no rule {name!r}")
    updated_flag = F.when(F.col("name") == name, is_active).otherwise(
        F.col("is_active")
    )
    txn.replace(
        VALIDATION_RULES,
        txn.read(VALIDATION_RULES).withColumn("is_active", updated_flag),
    )
