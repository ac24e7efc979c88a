"""Register published tables under stable names in the Spark catalog, so any SQL tool can query them in place.

Each name is a view over its table's data directories, so publishing copies no data. Views stay pinned to their
snapshot until they are republished, regardless of later writes to the store.
"""

from __future__ import annotations

import re

from starloom.functions.columns import quoted
from starloom.operators.merge import get_changes_table
from starloom.runtime.concurrency import map_concurrently
from starloom.runtime.errors import LoadRefused, NotFound
from starloom.runtime.files import resolve_hadoop_path
from starloom.sources.store import Snapshot
from starloom.sources.table import Table


def _build_view_query(snapshot: Snapshot, table: Table) -> str:
    folders = sorted(snapshot.slices(table).values())
    columns = ", ".join(
        f"CAST({quoted(field.name) if folders else 'NULL'} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in table.schema
    )
    if not folders:
        return f"SELECT {columns} WHERE false"
    file_system, root = resolve_hadoop_path(snapshot.spark, snapshot.store.root)
    escaped_root = re.sub(
        r"[][{}*?\\]", r"\\\g<0>", file_system.makeQualified(root).toString()
    )
    return f"SELECT {columns} FROM parquet." + quoted(
        f"{escaped_root}/{{{','.join(folders)}}}"
    )


def publish_views(snapshot: Snapshot, database: str) -> list[str]:
    """Create or replace a view for each snapshot table and return the view names. Creates ``database`` if needed."""
    spark = snapshot.spark
    tables = list(map(snapshot.table, snapshot.table_names()))
    if not tables:
        raise NotFound(f"nothing was ever published to {snapshot.store.root}")
    if uncompacted_tables := [
        table.name for table in tables if snapshot.slices(get_changes_table(table))
    ]:
        raise LoadRefused(
            f"the files of {uncompacted_tables[0]} lack its latest changes; export it instead"
        )

    def publish_view(table: Table) -> str:
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{quoted(table.name)} AS {_build_view_query(snapshot, table)}"
        )
        return f"{database}.{table.name}"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return map_concurrently(spark, publish_view, tables)
