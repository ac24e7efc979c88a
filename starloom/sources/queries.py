"""Run SQL, such as a stored rule or an ad hoc query, against named DataFrames."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.columns import quoted

# Runs a SQL query and returns its result.
QueryRunner = Callable[[str], DataFrame]

# Matches one SQL token: a raw string, string literal, quoted identifier, line comment, "/*", or single character.
_SQL_TOKEN_PATTERN = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\r\n]*|/\*|.""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")

# The inner CTE accepts only a query, whereas plain parentheses would also accept a table name.
_SUBQUERY_TEMPLATE = "SELECT * FROM (WITH answer AS (\n{text}\n) TABLE answer)"


def _find_comment_end(sql: str, start: int) -> int:
    """Return the end offset of the block comment that opens at ``start``, accounting for nested comments."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(sql, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise ValueError("a comment is never closed")


def _strip_trailing_tokens(sql: str) -> str:
    """Strip trailing semicolons, comments and whitespace from a SQL string."""
    pos = end = 0
    while token := _SQL_TOKEN_PATTERN.match(sql, pos):
        pos = _find_comment_end(sql, pos) if token[0] == "/*" else token.end()
        if not (token[0].isspace() or token[0].startswith((";", "--", "/*"))):
            end = pos
    return sql[:end]


@contextmanager
def querying(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[QueryRunner]:
    """Yield a function that runs SQL against ``tables``, from any session, without affecting existing views.

    Trailing semicolons and comments are allowed. The SQL runs as a subquery, so statements with side effects
    fail to parse and never execute. Returned DataFrames remain valid after the context exits.
    """
    views = {name: f"starloom_{uuid.uuid4().hex}" for name in tables}
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    ctes = ", ".join(
        f"{quoted(name)} AS (TABLE {global_temp_db}.{view})"
        for name, view in views.items()
    )
    with_clause = f"WITH {ctes} " if views else ""

    def run_query(sql: str) -> DataFrame:
        return spark.sql(
            with_clause + _SUBQUERY_TEMPLATE.format(text=_strip_trailing_tokens(sql))
        )

    try:
        for name, view in views.items():
            tables[name].createGlobalTempView(view)
        yield run_query
    finally:
        for view in views.values():
            spark.catalog.dropGlobalTempView(view)
