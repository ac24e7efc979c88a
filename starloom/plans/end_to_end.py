"""End-to-end pipeline from source extracts to a validated warehouse. Restarts skip completed stages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.money import Discount
from starloom.governance.runs import Run, RunLog
from starloom.governance.validation import validate_warehouse
from starloom.landing.copy import copy_system
from starloom.marts.refresh import refresh_marts
from starloom.runtime.concurrency import map_concurrently
from starloom.runtime.errors import LoadRefused
from starloom.runtime.scratch import new_scratch_path
from starloom.sources.documents import CopiedSystem
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import SYSTEMS, SourceSystem
from starloom.warehouse.loads import LOAD_REPORT, load_warehouse, warehouse_row_counts

STAGES = ("copy", "load_rental", "load_orders", "load_payroll", "marts", "rules")

_FINISHED_STAGES_KEY = "finished_stages"


class EndToEndRun:
    """A resumable pipeline run that writes a document folder per system and a warehouse folder under ``target``."""

    def __init__(self, extracts: Extracts, target: str):
        self.spark = extracts.spark
        self.extracts = extracts
        self.landing_zone = f"{target.rstrip('/')}/documents"
        self.store = TableStore(self.spark, f"{target.rstrip('/')}/warehouse")

    def proceed(self, stop_after: str | None = None) -> list[Run]:
        """Resume an unfinished run or start a new one, and return the run records of the executed stages.

        Each stage is logged as a separate run. An interrupted stage is safe to rerun because every stage
        overwrites its output.
        """
        stage_handlers: dict[str, Callable[[Run], None]] = {
            "copy": self._copy,
            **{
                f"load_{label.lower()}": partial(self._load, system)
                for label, system in SYSTEMS.items()
            },
            "marts": self._marts,
            "rules": self._rules,
        }
        finished_count = self.store.snapshot().marks.get(_FINISHED_STAGES_KEY, 0)
        runs = []
        for stage in STAGES[
            finished_count : STAGES.index(stop_after or STAGES[-1]) + 1
        ]:
            with RunLog(self.store).run(f"End_To_End:{stage}") as run:
                stage_handlers[stage](run)
            runs.append(run)
            if stage != STAGES[-1]:
                with self.store.draft() as txn:
                    txn.marks[_FINISHED_STAGES_KEY] = STAGES.index(stage) + 1
        return runs

    def _copy(self, run: Run) -> None:
        copy_to_landing_zone = partial(
            copy_system, self.extracts, target=self.landing_zone
        )
        results = map_concurrently(self.spark, copy_to_landing_zone, SYSTEMS.values())
        if failed_tables := [name for result in results for name in result.failed]:
            raise LoadRefused(
                f"these tables could not be copied: {', '.join(failed_tables)}"
            )
        run.notes = f"{sum(len(result.copied) for result in results)} tables copied."

    def _load(self, system: SourceSystem, run: Run) -> None:
        documents = CopiedSystem.in_landing_zone(self.spark, self.landing_zone, system)
        warehouse = load_warehouse(self.store, {system: documents})
        row_counts = warehouse_row_counts(
            warehouse, [system], counted=warehouse.read(LOAD_REPORT).collect()
        )
        run.records_processed = sum(table.row_count for table in row_counts.collect())

    def _marts(self, run: Run) -> None:
        run.records_processed = sum(
            mart.rows_loaded for mart in refresh_marts(self.store, Discount.FRACTION)
        )

    def _rules(self, run: Run) -> None:
        # Results are appended rather than overwritten, so reset the stage checkpoint in the same transaction.
        with self.store.draft() as txn:
            validate_warehouse(run, txn)
            txn.marks[_FINISHED_STAGES_KEY] = 0


def warehouse_end_to_end_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pause_after: str = "load_orders",
) -> DataFrame:
    """Run all stages, pausing once and resuming from persisted state, and return the row count of each table."""
    target = target or new_scratch_path(spark, "end-to-end")
    EndToEndRun(Extracts(spark, folder), target).proceed(stop_after=pause_after)
    resumed_run = EndToEndRun(Extracts(spark, folder), target)
    resumed_run.proceed()
    return warehouse_row_counts(resumed_run.store.snapshot())
