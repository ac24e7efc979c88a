"""Repair foreign keys in the payroll facts after the employee dimension is reloaded on its own.

Keys are looked up again by the source employee number stored on each fact row, so no source data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_labelled
from starloom.runtime.concurrency import map_concurrently
from starloom.runtime.scratch import spooled
from starloom.sources.store import Snapshot, TableStore
from starloom.sources.systems import PAYROLL
from starloom.sources.table import Table
from starloom.warehouse.integrity import validate_foreign_keys
from starloom.warehouse.tables import DIM_EMPLOYEE, FACT_SALARY, PERIOD_FACTS
from starloom.warehouse.writer import loading, with_attributes, with_key

PAYROLL_QUARANTINE = Table(
    "payroll_quarantine",
    """fact string NOT NULL, source_emp_no bigint NOT NULL, department_key bigint, amount decimal(12,2), title string,
    valid_from_key int, valid_to_key int, reason string NOT NULL, load_no int NOT NULL""",
)
EMPLOYEE_MISSING_REASON = "the employee is no longer in the dimension"


def _read_period_facts(warehouse: Snapshot) -> DataFrame:
    return union_labelled(
        "fact", {name: warehouse.read(table) for name, table in PERIOD_FACTS.items()}
    )


def relink_payroll(store: TableStore) -> Snapshot:
    """Update each payroll fact row with the current employee key, or quarantine it if the employee no longer exists.

    Commits only if every resulting key matches exactly one employee. The operation is idempotent.
    """
    with loading(store) as load:
        load.draft.require(FACT_SALARY)
        periods = _read_period_facts(load.draft).drop("employee_key")
        relinked_df = with_key(
            periods, "source_emp_no", load.stored(DIM_EMPLOYEE, PAYROLL), origin=periods
        )
        with spooled(store.spark, relinked_df, "relinked-periods") as staged_df:

            def replace_fact(fact_name: str) -> None:
                load.replace(
                    PERIOD_FACTS[fact_name],
                    PAYROLL,
                    staged_df.where(
                        f"fact = '{fact_name}' AND employee_key IS NOT NULL"
                    ),
                )

            map_concurrently(store.spark, replace_fact, PERIOD_FACTS)
            audit_columns = {
                "reason": F.lit(EMPLOYEE_MISSING_REASON),
                "load_no": F.lit(load.number),
            }
            load.draft.append(
                PAYROLL_QUARANTINE,
                staged_df.where("employee_key IS NULL").withColumns(audit_columns),
            )
        validate_foreign_keys(load.draft, _read_period_facts(load.draft), DIM_EMPLOYEE)
    return load.draft


def payroll_links(warehouse: Snapshot) -> DataFrame:
    """Return all payroll fact rows, including quarantined ones, with their ``status`` and referenced employee."""
    dfs_by_status = {
        "relinked": _read_period_facts(warehouse),
        "quarantined": warehouse.read(PAYROLL_QUARANTINE),
    }
    df = union_labelled("status", dfs_by_status)
    output_columns = [
        "fact",
        "source_emp_no",
        "valid_from_key",
        "valid_to_key",
        "amount",
        "status",
        "employee_key",
    ]
    linked_df = with_attributes(
        df, warehouse.read(DIM_EMPLOYEE), origin=df, linked_emp_no="source_id"
    )
    return linked_df.select(*output_columns, "linked_emp_no")
