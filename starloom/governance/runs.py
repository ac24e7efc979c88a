"""Audit log of job runs for a table store.

Each run writes one small JSON record when it starts and another when it ends. Records are written without a Spark
job and outside any transaction, so the final status is logged even if the cluster fails or nothing is committed.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import create_literal_df
from starloom.runtime.errors import summarize_error
from starloom.sources.store import TableStore
from starloom.sources.table import Table

log = logging.getLogger(__name__)

RUNNING = "Running"
SUCCESS = "Success"
FAILED = "Failed"

ETL_RUNS = Table(
    "etl_runs",
    """run_id bigint, job_name string, started_at timestamp_ntz, status string, duration_seconds int,
    records_processed bigint, records_rejected bigint, notes string, error_text string""",
)
_OPENED = "etl_runs/{:012d}-1-opened.json"
_CLOSED = "etl_runs/{:012d}-2-closed.json"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """Audit record for one run. The job updates its metrics during execution."""

    run_id: int
    job_name: str
    started_at: datetime
    status: str = RUNNING
    duration_seconds: int | None = None
    records_processed: int = 0
    records_rejected: int = 0
    notes: str | None = None
    error_text: str | None = None

    def fail(self, notes: str) -> None:
        """Mark the run as failed because the job completed with an unacceptable result."""
        self.status, self.notes = FAILED, notes

    def abort(self, error_text: str) -> None:
        """Mark the run as failed because the job could not complete, and record the error."""
        self.fail(error_text)
        self.error_text = error_text


class RunLog:
    """Run history for the jobs that write to ``store``."""

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self.files = store.files

    @contextmanager
    def run(self, job_name: str) -> Iterator[Run]:
        """Log the start of a run under a new ID, then log its final status when the block exits.

        The run succeeds unless the block marks it as failed or raises. Exceptions are recorded and re-raised.
        """
        latest = self.latest()
        run = Run(latest["run_id"] + 1 if latest else 1, job_name, utc_now())
        start_time = time.monotonic()
        self._record(run, _OPENED)
        try:
            yield run
        except BaseException as error:
            run.abort(f"Unhandled ETL error: {summarize_error(error)}")
            raise
        finally:
            run.status = SUCCESS if run.status == RUNNING else run.status
            run.duration_seconds = int(time.monotonic() - start_time)
            self._record(run, _CLOSED)

    def latest(self) -> dict | None:
        """Return the record of the most recently started run, or None if there are no runs."""
        run_id = self.files.last_number(_OPENED)
        path_template = (
            _CLOSED if self.files.exists(_CLOSED.format(run_id)) else _OPENED
        )
        return (
            json.loads(self.files.read_text(path_template.format(run_id)))
            if run_id
            else None
        )

    def latest_row(self) -> DataFrame:
        """Return :meth:`latest` as a single-row DataFrame."""
        return create_literal_df(self.spark, [self.latest()], ETL_RUNS.ddl)

    def runs(self) -> DataFrame:
        """Return the latest record for each run."""
        if not self.files.exists(ETL_RUNS.name):
            return ETL_RUNS.empty(self.spark)
        folder = f"{self.files.root}/{ETL_RUNS.name}"
        records = self.spark.read.schema(ETL_RUNS.ddl).json(
            folder, pathGlobFilter="*.json"
        )
        latest_record = F.max_by(
            F.struct(*ETL_RUNS.columns), F.col("status") != RUNNING
        )
        return (
            records.groupBy("run_id")
            .agg(latest_record.alias("record"))
            .select("record.*")
        )

    def _record(self, run: Run, path_template: str) -> None:
        self.files.create_text(
            path_template.format(run.run_id), json.dumps(asdict(run), default=str)
        )
        log.info("run %d of %s: %s", run.run_id, run.job_name, run.notes or run.status)
