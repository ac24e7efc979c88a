"""Table definitions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import quoted


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema. The key column, if any, must be declared first.

    ``slice_by`` is an optional low-cardinality SQL expression with short values, such as a month. If set, the table
    is stored as one partition per value, and updates rewrite only the affected partitions.
    """

    name: str
    ddl: str
    slice_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.ddl.split()[0]

    def slice_name(self) -> Column:
        """Return an expression for each row's partition name."""
        return F.coalesce(F.expr(self.slice_by).cast("string"), F.lit("none"))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, filling missing ones with null. Nulls in NOT NULL columns raise."""
        input_columns = set(df.columns)
        expressions = []
        for field in self.schema:
            name = quoted(field.name)
            expr = f"CAST({name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('{self.name}.{field.name} must not be null'))"
            expressions.append(f"{expr} AS {name}")
        return df.selectExpr(*expressions)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the table's columns that the optimizer recognizes as empty."""
        return spark.range(1).select().to(self.schema.toNullable()).where("false")
