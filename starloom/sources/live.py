"""Live relational sources, read through the Spark catalog or JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType

from starloom.functions.columns import quoted

log = logging.getLogger(__name__)


class _BaseTableSource(Mapping):
    """A source that lists its base tables, excluding views, and reads each table in full."""

    table_names: list[str]

    def __contains__(self, name: object) -> bool:
        return name in self.table_names

    def __iter__(self) -> Iterator[str]:
        return iter(self.table_names)

    def __len__(self) -> int:
        return len(self.table_names)


class CatalogDatabase(_BaseTableSource):
    """A database registered in the session's catalog, such as ``shop`` or ``some_catalog.shop``."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    @cached_property
    def table_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.database)
        return sorted(
            table.name
            for table in tables
            if not table.isTemporary and table.tableType != "VIEW"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{quoted(name)}")


class JdbcDatabase(_BaseTableSource):
    """A schema in a JDBC database that supports the standard ``INFORMATION_SCHEMA``.

    ``options`` are Spark JDBC options, such as the URL and credentials. Each table is read over up to
    ``connections`` connections, range-partitioned on its first non-constant integer or date column.
    ``split_columns`` overrides the partition column for tables where the default is skewed.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        schema: str,
        connections: int = 8,
        split_columns: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **options}
        self.schema = schema
        self.connections = connections
        self.split_columns = dict(split_columns or {})

    def _load(self, table: str, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**{**self.options, "dbtable": table, **options})
            .load()
        )

    @staticmethod
    def _identifier(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    @cached_property
    def table_names(self) -> list[str]:
        tables = self._load("INFORMATION_SCHEMA.TABLES")
        base_tables = tables.where(
            (tables["TABLE_TYPE"] == "BASE TABLE")
            & (tables["TABLE_SCHEMA"] == self.schema)
        )
        return sorted(name for (name,) in base_tables.select("TABLE_NAME").collect())

    def __getitem__(self, name: str) -> DataFrame:
        table = f"{self._identifier(self.schema)}.{self._identifier(name)}"
        df = self._load(table)
        candidate_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (IntegralType, DateType))
        ]
        for column in (
            [self.split_columns[name]]
            if name in self.split_columns
            else candidate_columns
        ):
            col_sql = self._identifier(column)
            low, high = self._load(
                f"(SELECT MIN({col_sql}) AS low, MAX({col_sql}) AS high FROM {table}) bounds"
            ).first()
            if low != high:
                return self._load(
                    table,
                    partitionColumn=column,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        log.warning(
            "%s has no integer or date column that varies, and is read over one connection",
            table,
        )
        return df
