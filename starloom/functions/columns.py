"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, truncating toward zero. Unlike ``/``, this avoids a cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 where ``sum`` would return null."""
    return F.zeroifnull(F.sum(value))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Return whether any of the conditions is true. The result is never null."""
    return reduce(operator.or_, map(as_column, conditions)).eqNullSafe(True)


def matching_labels(conditions: Mapping[str, ColumnOrName]) -> Column:
    """Return an array of the labels whose condition is true."""
    labels = (
        F.when(as_column(condition), label).otherwise("")
        for label, condition in conditions.items()
    )
    return F.array_remove(F.array(*labels), "")


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def quoted(name: str) -> str:
    """Quote a column or table name as a Spark identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
