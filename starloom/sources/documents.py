"""JSON document collections: the landing zone between the source systems and the warehouse."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.columns import quoted
from starloom.functions.text import valid_text
from starloom.runtime.errors import NotFound
from starloom.runtime.scratch import new_scratch_path
from starloom.sources.store import TableStore
from starloom.sources.systems import SourceSystem
from starloom.sources.table import Table

# Write null fields explicitly and preserve microsecond precision in timestamps.
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# JSON repeats every field name in every document, so even the fastest gzip level saves most of the space. Gzip files
# are not splittable, so cap the number of documents per file.
DOCUMENTS_PER_FILE = 250_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_COMPRESS_SETTING = "mapreduce.output.fileoutputformat.compress"

# By default Spark would parse a malformed document as a row of nulls.
_READ_OPTIONS = {"mode": "FAILFAST"}

# Read types for the source types that are stored as a different type. Decimals are parsed directly from the
# JSON text rather than through a double, so monetary values stay exact.
_STORAGE_TYPES = {"binary": "string", "date": "timestamp_ntz"}


def open_document_store(
    spark: SparkSession, landing_zone: str | None, source_name: str
) -> TableStore:
    """Open a source's JSON Lines store under ``landing_zone``, or under a scratch directory if none is given.

    All but small collections are gzipped, unless output compression is explicitly configured in the session.
    """
    landing_zone = landing_zone or new_scratch_path(spark, "documents")
    path = f"{landing_zone.rstrip('/')}/{source_name.lower()}"
    has_compression_conf = any(
        spark.conf.get(prefix + _COMPRESS_SETTING, None)
        for prefix in ("", "spark.hadoop.")
    )
    bulk_options = {
        "maxRecordsPerFile": str(DOCUMENTS_PER_FILE),
        **({} if has_compression_conf else _GZIP_OPTIONS),
    }
    return TableStore(spark, path, "json", _WRITE_OPTIONS, _READ_OPTIONS, bulk_options)


def _cast_to_document_type(
    name: str, dtype: DataType, keep_time_of_day: bool
) -> Column | None:
    if isinstance(dtype, BinaryType):
        return valid_text(name)
    if isinstance(dtype, DecimalType):
        return F.col(name).cast("double")
    if isinstance(dtype, DateType) or (
        isinstance(dtype, (TimestampNTZType, TimestampType)) and not keep_time_of_day
    ):
        return F.col(name).cast("date").cast("timestamp_ntz")
    return None


def to_documents(df: DataFrame, keep_time_of_day: bool) -> DataFrame:
    """Cast columns to the types used in JSON documents.

    Decimals become doubles, binary values become strings and dates become timestamps at midnight. Timestamps are
    also truncated to midnight unless ``keep_time_of_day`` is set.
    """
    casts = {
        field.name: _cast_to_document_type(
            quoted(field.name), field.dataType, keep_time_of_day
        )
        for field in df.schema
    }
    return df.withColumns(
        {name: expr for name, expr in casts.items() if expr is not None}
    )


def define_collection(name: str, documents: DataFrame) -> Table:
    """Build a table definition from the schema of ``documents``, with every field nullable."""
    return Table(name, documents.schema.toNullable().toDDL())


class CopiedSystem(Mapping):
    """A source system's tables, read from its document collections with the declared schemas."""

    def __init__(self, store: TableStore, system: SourceSystem):
        self.snapshot = store.snapshot()
        self.system = system

    @classmethod
    def in_landing_zone(
        cls, spark: SparkSession, landing_zone: str, system: SourceSystem
    ) -> CopiedSystem:
        return cls(open_document_store(spark, landing_zone, system.label), system)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.snapshot.table_names() and not self.system.may_lack(name):
            raise NotFound(f"{self.snapshot.store.root} holds no collection {name!r}")
        if name not in self.system.table_names:
            return self.snapshot.read(self.snapshot.table(name))
        column_types = self.system.column_types(name)
        ddl = ", ".join(
            f"{column} {_STORAGE_TYPES.get(dtype, dtype)}"
            for column, dtype in column_types.items()
        )
        date_casts = {
            column: F.col(column).cast("date")
            for column, dtype in column_types.items()
            if dtype == "date"
        }
        return self.snapshot.read(Table(name, ddl)).withColumns(date_casts)

    def __iter__(self) -> Iterator[str]:
        return iter(self.snapshot.table_names())

    def __len__(self) -> int:
        return len(self.snapshot.table_names())
