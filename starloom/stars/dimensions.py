"""Star schema dimensions: one row per source record, with surrogate keys assigned from 1 in natural key order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import with_sequence
from starloom.operators.lookups import lookup
from starloom.sources.systems import Source
from starloom.sources.table import Table
from starloom.sources.views import denormalize_addresses

# Maps each dimension table to a DataFrame containing at least its surrogate key and natural key.
Dimensions = Mapping[Table, DataFrame]


def natural_key_column(dimension: Table) -> str:
    """Return the name of the dimension's natural key column, such as ``store_id``."""
    return dimension.columns[1]


def _get_source_rows(shop: Source, dimension: Table) -> DataFrame:
    return shop[natural_key_column(dimension).removesuffix("_id")].withColumnRenamed(
        "id", natural_key_column(dimension)
    )


def _with_location(df: DataFrame, shop: Source, dimension: Table) -> DataFrame:
    return (
        lookup(df, denormalize_addresses(shop), "address_id")
        if "city" in dimension.columns
        else df
    )


def members(shop: Source, dimension: Table) -> DataFrame:
    """Return a dimension's rows without surrogate keys."""
    return _with_location(_get_source_rows(shop, dimension), shop, dimension)


def build_dimension(shop: Source, dimension: Table) -> DataFrame:
    """Build a dimension from its source rows and assign surrogate keys."""
    keyed_df = with_sequence(
        _get_source_rows(shop, dimension),
        dimension.key,
        [natural_key_column(dimension)],
    )
    return _with_location(keyed_df, shop, dimension)


def build_natural_key_dimensions(
    shop: Source, dimensions: Iterable[Table]
) -> Dimensions:
    """Build dimensions that use the natural key as the surrogate key, which is sufficient for existence checks."""
    return {
        table: _get_source_rows(shop, table).withColumn(
            table.key, F.col(natural_key_column(table))
        )
        for table in dimensions
    }
