"""Trial run of the payroll load on the first rows of each collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import count_rows_by_label, union_labelled
from starloom.runtime.concurrency import map_concurrently
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import PAYROLL
from starloom.warehouse import tables
from starloom.warehouse.loads import load_warehouse

TRIAL_ROW_LIMIT = 1000

_TARGET_TABLES = {
    "employee": tables.DIM_EMPLOYEE,
    "department": tables.DIM_DEPARTMENT,
    **tables.PERIOD_FACTS,
}


def _first_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, sorted by all columns (nulls last) so that trial runs are deterministic."""
    return materialize(
        df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(limit), "trial"
    )


def payroll_trial_load(
    spark: SparkSession,
    extracts_dir: str,
    target: str | None = None,
    limit: int = TRIAL_ROW_LIMIT,
) -> DataFrame:
    """Load the first ``limit`` rows of each payroll collection into a separate target and return row counts per step.

    The limit applies per collection, so period rows for employees outside the limit are read but not loaded.
    """
    payroll = Extracts(spark, extracts_dir).payroll
    sources = {name: payroll[name] for name in _TARGET_TABLES}
    samples = dict(
        zip(
            sources,
            map_concurrently(
                spark, lambda df: _first_rows(df, limit), sources.values()
            ),
        )
    )
    warehouse = load_warehouse(
        TableStore(spark, target), {PAYROLL: samples}, purpose="trial"
    )
    loaded = {name: warehouse.read(table) for name, table in _TARGET_TABLES.items()}

    steps = {"source_rows": sources, "rows_read": samples, "rows_loaded": loaded}
    labelled = {
        name: union_labelled(
            "step", {step: steps[step][name].select() for step in steps}
        )
        for name in sources
    }
    step_counts = (F.count_if(F.col("step") == step).alias(step) for step in steps)
    return count_rows_by_label("collection", labelled, *step_counts).drop("row_count")
