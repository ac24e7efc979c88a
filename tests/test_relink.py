"""Tests for relinking payroll facts after employee surrogate keys change."""

import pytest
from pyspark.sql import functions as F

from starloom.cli.main import main
from starloom.runtime.errors import LoadRefused
from starloom.sources.extracts import Extracts
from starloom.sources.systems import PAYROLL
from starloom.warehouse.loads import load_extracts
from starloom.warehouse.relink import (
    EMPLOYEE_MISSING_REASON,
    PAYROLL_QUARANTINE,
    payroll_links,
    relink_payroll,
)
from starloom.warehouse.tables import DIM_EMPLOYEE, FACT_SALARY
from starloom.warehouse.writer import loading
from tests.support.compare import assert_rows, row_multiset
from tests.support.extracts import period


def test_payroll_rows_are_relinked_or_quarantined_once(spark, extracts, store):
    def rekey_employees(key, condition: str) -> None:
        with loading(store) as load:
            load.replace(
                DIM_EMPLOYEE,
                PAYROLL,
                store.read(DIM_EMPLOYEE)
                .where(condition)
                .withColumn("employee_key", key),
            )

    periods = [period("salary", 1, "2020-01-01", None)] * 2 + [
        period("title", 2, None, None, title="Clerk")
    ]
    folder = extracts(employee=[{"emp_no": 1}, {"emp_no": 2}], employee_period=periods)
    salaries = row_multiset(
        load_extracts(Extracts(spark, folder), store, PAYROLL).read(FACT_SALARY)
    )

    rekey_employees(F.lit(5), condition="true")
    with pytest.raises(LoadRefused, match="names 2 members"):
        relink_payroll(store)
    assert row_multiset(store.read(FACT_SALARY)) == salaries

    rekey_employees(F.lit(77), condition="source_id = 1")
    assert main(["relink-payroll", "--target", store.root]) == 0
    links = payroll_links(relink_payroll(store)).select(
        "fact", "status", "employee_key", "linked_emp_no"
    )
    assert_rows(
        links,
        [("salary", "relinked", 77, 1)] * 2 + [("title", "quarantined", None, None)],
    )
    assert row_multiset(
        store.read(PAYROLL_QUARANTINE), "source_emp_no", "title", "reason"
    ) == {(2, "Clerk", EMPLOYEE_MISSING_REASON): 1}
