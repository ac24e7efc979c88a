"""A file-based table store with atomic multi-table commits.

A load writes a dozen tables, and readers must never see a partial load. Spark's overwrite mode cannot guarantee
that: it clears the target directory before the new write has succeeded. Instead, every write is an ordinary
Spark write to a new directory, and a small versioned manifest lists the directories that make up each table.
Creating the next manifest commits all of a job's writes atomically::

    _listings/000000000007.json
    dim_customer/5f0c.../part-00000...

A table consists of named partitions ("slices" in the API), such as one per source system or month, which can be
overwritten independently. Files are never deleted; :meth:`TableStore.unlisted_folders` lists cleanup candidates
for a retention job. A store supports only one writing job at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starloom.runtime.errors import ConcurrentChange, LoadRefused, NotFound
from starloom.runtime.files import FileStore
from starloom.runtime.scratch import NO_SUCCESS_MARKER, new_scratch_path
from starloom.runtime.sizes import estimate_size_bytes
from starloom.sources.table import Table

# Number of appends to a table after which their small files are compacted into one partition.
APPENDS_BEFORE_GATHERING = 100

# Writes whose estimated size is unknown or exceeds this threshold use the store's bulk options.
BULK_BYTES = 2**18

_DEFAULT_PARTITION = "all"
_APPEND_PREFIX = "appended/"
_MANIFEST_PATH_TEMPLATE = "_listings/{:012d}.json"
_WRITE_ID_GLOB = "[0-9a-f]" * 32


class Snapshot:
    """A store's tables as of the latest commit. DataFrames read from it remain valid after later commits.

    ``marks`` holds small metadata values committed with the tables, such as the last batch applied.
    """

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self.store = store
        self.version = store.files.last_number(_MANIFEST_PATH_TEMPLATE)
        manifest = (
            json.loads(
                store.files.read_text(_MANIFEST_PATH_TEMPLATE.format(self.version))
            )
            if self.version
            else {}
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> Table:
        """Return a stored table's definition as of its last write."""
        if name not in self._tables:
            raise NotFound(f"{self.store.root} holds no table {name}")
        entry = self._tables[name]
        return Table(name, entry["ddl"], entry["slice_by"])

    def slices(self, table: Table) -> dict[str, str]:
        """Map each partition name to its directory. The result is empty if the table was never written."""
        return dict(self._tables.get(table.name, {}).get("slices", {}))

    def require(self, table: Table) -> None:
        """Raise ``NotFound`` if the table is missing, so a wrong path is not mistaken for an empty dataset."""
        self.table(table.name)

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table or selected partitions with the declared schema. Missing ones are treated as empty."""
        partition_dirs = self.slices(table)
        selected = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        if not selected:
            return table.empty(self.spark)
        reader = (
            self.spark.read.format(self.store.file_format)
            .options(**self.store.read_options)
            .schema(table.ddl)
        )
        return reader.load(
            sorted(f"{self.store.root}/{partition_dirs[name]}" for name in selected)
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all stored tables, keyed by name."""
        return {name: self.read(self.table(name)) for name in self.table_names()}


class Transaction(Snapshot):
    """A writable snapshot with read-your-writes semantics. Multiple threads may write to it."""

    def __init__(self, store: TableStore):
        super().__init__(store)
        self._lock = threading.Lock()

    def reserve_for(self, purpose: str) -> None:
        """Reserve the store, raising if it has another purpose. Prevents table name collisions between jobs."""
        if (existing_purpose := self.marks.setdefault("purpose", purpose)) != purpose:
            raise LoadRefused(
                f"{self.store.root} holds the {existing_purpose}; the {purpose} must go to another folder"
            )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table and return it as stored."""
        if table.slice_by:
            self.replace_slices(table, self.slices(table), rows)
            return self.read(table)
        return self.replace_slice(
            table, _DEFAULT_PARTITION, rows, dropping=self.slices(table)
        )

    def replace_slice(
        self, table: Table, name: str, rows: DataFrame, dropping: Iterable[str] = ()
    ) -> DataFrame:
        """Overwrite and read back one partition, even if ``rows`` is empty. Drop the partitions in ``dropping``."""
        write_dir = self._new_folder(table)
        self._writer(table.conform(rows)).save(f"{self.store.root}/{write_dir}")
        self._list(table, {name: write_dir}, dropping)
        return self.read(table, [name])

    def replace_slices(
        self,
        table: Table,
        partitions: Iterable[str],
        rows: DataFrame,
        unchanged_rows: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions of a table with ``slice_by``, dropping any that receive no rows.

        ``unchanged_rows`` must come from those same partitions, and are rewritten without a shuffle.
        """
        partitions = set(partitions)
        write_dir = self._new_folder(table)
        # Rebalance to write few files per partition while still splitting partitions too large for one task.
        output_df = (
            table.conform(rows)
            .withColumn("slice", table.slice_name())
            .hint("rebalance", "slice")
        )
        if unchanged_rows is not None:
            output_df = output_df.unionByName(
                unchanged_rows.withColumn("slice", table.slice_name())
            )
        self._writer(output_df).partitionBy("slice").save(
            f"{self.store.root}/{write_dir}"
        )
        dir_names = self.store.files.names(f"{write_dir}/slice=*")
        written = {
            name.removeprefix("slice="): f"{write_dir}/{name}" for name in dir_names
        }
        if conflicts := (written.keys() & self.slices(table).keys()) - partitions:
            raise ValueError(
                f"rows fall in slices of {table.name} that were to be kept: {sorted(conflicts)}"
            )
        self._list(table, written, partitions)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them as stored."""
        prior_appends = [
            name for name in self.slices(table) if name.startswith(_APPEND_PREFIX)
        ]
        if len(prior_appends) >= APPENDS_BEFORE_GATHERING:
            self.replace_slice(
                table,
                uuid.uuid4().hex,
                self.read(table, prior_appends),
                dropping=prior_appends,
            )
        return self.replace_slice(table, _APPEND_PREFIX + uuid.uuid4().hex, rows)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._list(table, {}, self.slices(table))

    def _new_folder(self, table: Table) -> str:
        # Copied tables keep their source names, which may contain arbitrary characters.
        sanitized_name = (
            re.sub("[^A-Za-z0-9]+", "_", table.name).strip("_")[:100] or "table"
        )
        return f"{sanitized_name}/{uuid.uuid4().hex}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.store.file_format).options(
            **self.store.write_options
        )
        is_bulk = self.store.bulk_options and estimate_size_bytes(rows) > BULK_BYTES
        return writer.options(**self.store.bulk_options) if is_bulk else writer

    def _list(
        self, table: Table, written: Mapping[str, str], dropped: Iterable[str]
    ) -> None:
        dropped = set(dropped)
        with self._lock:
            retained = {
                name: path
                for name, path in self.slices(table).items()
                if name not in dropped
            }
            self._tables[table.name] = {
                "ddl": table.ddl,
                "slice_by": table.slice_by,
                "slices": {**retained, **written},
            }

    def _publish(self) -> None:
        manifest = {
            "version": self.version + 1,
            "marks": self.marks,
            "tables": self._tables,
        }
        try:
            self.store.files.create_text(
                _MANIFEST_PATH_TEMPLATE.format(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentChange(
                f"another job published to {self.store.root} in the meantime"
            ) from error


class TableStore:
    """A table store located at ``root``, which defaults to a new scratch directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
        read_options: Mapping[str, str] | None = None,
        bulk_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.files = FileStore(spark, root or new_scratch_path(spark, "tables"))
        self.root = self.files.root
        self.file_format = file_format
        # The manifest tracks completed writes, so _SUCCESS markers are unnecessary.
        self.write_options = {**NO_SUCCESS_MARKER, **(write_options or {})}
        self.read_options = dict(read_options or {})
        self.bulk_options = dict(bulk_options or {})

    def snapshot(self) -> Snapshot:
        return Snapshot(self)

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is committed if the block raises."""
        transaction = Transaction(self)
        yield transaction
        transaction._publish()

    def reserve_for(self, purpose: str) -> None:
        """Run :meth:`Transaction.reserve_for` up front, for jobs that commit multiple times."""
        if self.snapshot().marks.get("purpose") != purpose:
            with self.draft() as transaction:
                transaction.reserve_for(purpose)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite and commit a single table, and return it as stored."""
        with self.draft() as transaction:
            return transaction.replace(table, rows)

    def unlisted_folders(self) -> list[str]:
        """List unreferenced directories: overwritten partitions and the output of failed or still-running jobs."""
        snapshot = self.snapshot()
        if not snapshot.version:
            raise NotFound(f"nothing was ever published to {self.root}")
        tables = map(snapshot.table, snapshot.table_names())
        referenced_dirs = {
            path for table in tables for path in snapshot.slices(table).values()
        }
        referenced_parents = {path.rpartition("/slice=")[0] for path in referenced_dirs}
        candidate_dirs = []
        for table in self.files.names("[A-Za-z0-9]*"):
            for write_dir in (
                f"{table}/{name}"
                for name in self.files.names(f"{table}/{_WRITE_ID_GLOB}")
            ):
                if write_dir in referenced_parents:
                    candidate_dirs += (
                        f"{write_dir}/{name}"
                        for name in self.files.names(f"{write_dir}/slice=*")
                    )
                else:
                    candidate_dirs.append(write_dir)
        return [
            f"{self.root}/{path}"
            for path in candidate_dirs
            if path not in referenced_dirs
        ]
