"""Helpers for comparing DataFrames with each other and with DuckDB results over the same files."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as row tuples, rounding doubles to ten significant digits."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(df, *columns))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert row_multiset(df) == Counter(expected)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view named after the file."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return conn.sql(sql).to_arrow_table()


def diff_against_duckdb(
    df: DataFrame, data_dir: str, sql: str
) -> dict[str, list[tuple]]:
    """Return up to five mismatched rows from each of Spark and DuckDB, or an empty dict if the results match.

    Columns that the query omits, such as non-deterministic surrogate keys, are not compared.
    """
    duckdb_result = query_duckdb(data_dir, sql)
    actual = row_multiset(df, *duckdb_result.column_names)
    expected = Counter(_to_tuples(duckdb_result))
    diffs = {"only in Spark": actual - expected, "only in DuckDB": expected - actual}
    return {side: list(rows)[:5] for side, rows in diffs.items() if rows}
