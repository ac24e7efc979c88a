"""Read a directory of raw Parquet extracts with declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.runtime.errors import NotFound
from starloom.runtime.files import FileStore
from starloom.runtime.session import apply_defaults
from starloom.sources.systems import (
    FILE_TABLES,
    ORDERS,
    PAYROLL,
    RENTAL,
    RULE_REGISTRY,
    SourceSystem,
)


class Extracts:
    """Reader for the extracts in ``folder``, each stored as a ``<name>.parquet`` file or directory.

    ``rental``, ``orders`` and ``payroll`` expose each system's tables by unqualified name. Creating an instance
    also applies the session defaults that the jobs depend on.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._sources = {
            system: ExtractedSystem(self, system)
            for system in (RENTAL, ORDERS, PAYROLL)
        }
        self.rental = self.source(RENTAL)
        self.orders = self.source(ORDERS)
        self.payroll = self.source(PAYROLL)

    def source(self, system: SourceSystem) -> ExtractedSystem:
        return self._sources[system]

    def file(self, name: str) -> DataFrame:
        """Read a raw extract file in full, inferring the schema if none is declared."""
        if name not in self._opened:
            reader = (
                self.spark.read.schema(FILE_TABLES[name].ddl)
                if name in FILE_TABLES
                else self.spark.read
            )
            self._opened[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._opened[name]

    def collection(self, file_name: str, name: str) -> DataFrame:
        """Filter a shared file to one collection, keeping every column except ``collection``."""
        return (
            self.file(file_name).where(F.col("collection") == name).drop("collection")
        )

    def all_files(self) -> dict[str, DataFrame]:
        """Read every declared file that exists in the directory."""
        file_store = FileStore(self.spark, self.folder)
        return {
            name: self.file(name)
            for name in FILE_TABLES
            if file_store.exists(f"{name}.parquet")
        }

    def rules(self) -> DataFrame:
        """Read the data quality rule registry delivered with the extracts."""
        return self.collection(RULE_REGISTRY.file, "rule").select(
            *RULE_REGISTRY.columns
        )


class ExtractedSystem(Mapping):
    """A source system's tables in an extract directory. Iteration also includes undeclared collections."""

    def __init__(self, extracts: Extracts, system: SourceSystem):
        self.extracts = extracts
        self.system = system

    @cached_property
    def found_collections(self) -> list[str]:
        """The distinct collection names in the system's ``open_file``, one per source table."""
        if self.system.open_file is None:
            return []
        rows = (
            self.extracts.file(self.system.open_file)
            .select("collection")
            .distinct()
            .collect()
        )
        return sorted(name for (name,) in rows if name is not None)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.system.collections:
            collection = self.system.collections[name]
            return self.extracts.collection(collection.file, name).select(
                *collection.columns
            )
        if name not in self.system.own_files and name in self.found_collections:
            return self.extracts.collection(self.system.open_file, name)
        if name not in self.system.own_files:
            raise NotFound(f"the {self.system.label} source has no table {name!r}")
        return self.extracts.file(name)

    def __contains__(self, name: object) -> bool:
        return name in list(self)

    def __iter__(self) -> Iterator[str]:
        required_tables = [
            name for name in self.system.table_names if not self.system.may_lack(name)
        ]
        return iter(dict.fromkeys([*required_tables, *self.found_collections]))

    def __len__(self) -> int:
        return len(list(iter(self)))
