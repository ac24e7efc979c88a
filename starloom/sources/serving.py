"""Export committed tables to the serving databases used by BI tools."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from starloom.functions.columns import quoted
from starloom.operators.merge import read_current_tables, read_current
from starloom.runtime.concurrency import map_concurrently
from starloom.sources.store import Snapshot

# Overwrites the named table, creating it if it does not exist.
Sink = Callable[[str, DataFrame], None]


def catalog_sink(database: str) -> Sink:
    """Return a sink that writes to a database in the session's catalog, using the catalog's default format."""
    return lambda name, df: df.write.mode("overwrite").saveAsTable(
        f"{database}.{quoted(name)}"
    )


def jdbc_sink(options: Mapping[str, str], schema: str, connections: int = 8) -> Sink:
    """Return a sink that writes each table to a JDBC schema in batches, over up to ``connections`` connections.

    Existing tables are truncated rather than dropped, to preserve their indexes and grants.
    """
    jdbc_options = {
        "truncate": "true",
        "batchsize": "10000",
        "numPartitions": str(connections),
        **options,
    }
    return lambda name, df: df.write.save(
        format="jdbc", mode="overwrite", dbtable=f"{schema}.{name}", **jdbc_options
    )


def export_tables(
    snapshot: Snapshot, sink: Sink, table_names: Iterable[str] = ()
) -> list[str]:
    """Write the given tables (all by default) from a single snapshot to the sink, and return their names."""
    tables = [
        snapshot.table(name)
        for name in list(table_names) or read_current_tables(snapshot)
    ]
    map_concurrently(
        snapshot.spark,
        lambda table: sink(table.name, read_current(snapshot, table)),
        tables,
    )
    return [table.name for table in tables]
