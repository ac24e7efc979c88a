"""Many-to-one joins from facts to dimension members, and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all, union_labelled
from starloom.operators.skew import HotKeyProfile, find_hot_keys, salted_join
from starloom.runtime.sizes import fits_broadcast

LookupOrigin = DataFrame | HotKeyProfile


def lookup(
    rows: DataFrame,
    members: DataFrame,
    key: str | list[str],
    how: str = "left",
    origin: LookupOrigin | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join potentially skewed ``rows`` to the lookup table ``members``, which has few rows per key.

    Spark broadcasts ``members`` if it is small enough. Otherwise, adaptive query execution (AQE) splits skewed
    partitions across tasks, but only if both sides come directly from the join's own shuffle. If ``members`` was
    just grouped by the join key, the join would reuse that partitioning and silently skip skew handling.
    Wrapping the key in a no-op expression that the optimizer does not remove prevents this reuse.

    AQE can miss skew when rows are identical in all selected columns. In that case, pass their stored source table
    as ``origin``. It is sampled for hot values of ``key``, which must be a single column, and those are salted.
    Lookups on different keys of one table can share a :class:`HotKeyProfile` to sample it only once.

    If ``may_broadcast`` is false, ``members`` never passes through the driver, regardless of its estimated size.
    """
    members = members if may_broadcast else members.hint("merge")
    source_df = origin.rows if isinstance(origin, HotKeyProfile) else origin
    if (
        source_df is not None
        and not fits_broadcast(source_df)
        and not (may_broadcast and fits_broadcast(members))
    ):
        if hot_keys := find_hot_keys(origin, key):
            return salted_join(rows, members, key, how, hot_keys)
    join_keys = [key] if isinstance(key, str) else key
    wrapped_keys = {name: F.greatest(name, name) for name in join_keys}
    return rows.join(members.withColumns(wrapped_keys), join_keys, how)


def _ids(members: DataFrame, id_col: str, column: str) -> DataFrame:
    return members.select(id_col).toDF(column)


def filter_matched(
    rows: DataFrame,
    column: str,
    members: DataFrame,
    id_col: str = "id",
    origin: LookupOrigin | None = None,
) -> DataFrame:
    """Return rows whose ``column`` matches an id in ``members``. Nulls never match."""
    return lookup(rows, _ids(members, id_col, column), column, "left_semi", origin)


def filter_unmatched(
    rows: DataFrame, column: str, members: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Return rows whose ``column`` is null or has no match in ``members``."""
    return lookup(rows, _ids(members, id_col, column), column, "left_anti")


def flag_unknown(
    rows: DataFrame,
    flag_col: str,
    column: str,
    members: DataFrame,
    id_col: str = "id",
    origin: LookupOrigin | None = None,
) -> DataFrame:
    """Add ``flag_col``, true where ``column`` is null or has no match in ``members``. Member ids must be unique."""
    known_ids = _ids(members, id_col, column).withColumn(flag_col, F.lit(False))
    return lookup(rows, known_ids, column, origin=origin).withColumn(
        flag_col, F.isnull(flag_col)
    )


def null_if_unmatched(
    rows: DataFrame, column: str, members: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Set ``column`` to null where it has no match in ``members``. Member ids must be unique."""
    known_ids = members.select(id_col, id_col).toDF(column, "_known")
    return (
        lookup(rows, known_ids, column).drop(column).withColumnRenamed("_known", column)
    )


def key_range_predicate(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate that checks whether ``key`` is between its minimum and maximum in ``batch_df``, inclusive.

    The predicate is pushed down to the scan. If keys are assigned in increasing order, file statistics let Spark
    skip most of a large table.
    """
    return F.col(key).between(*batch_df.agg(F.min(key), F.max(key)).first())


def filter_by_key_range(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the key range of ``batch_df``, using :func:`key_range_predicate`."""
    return df.where(key_range_predicate(batch_df, key))


def filter_by_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose ``key`` appears in ``batch_df``, which must have one row per key.

    Only the batch's key range is scanned, and no shuffle is needed if the batch is small.
    """
    return filter_matched(filter_by_key_range(df, batch_df, key), key, batch_df, key)


def count_key_references(
    rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the referencing ``rows`` and matching parent ``members`` for each ``key_column`` and ``key``.

    ``parents`` maps each foreign key column to its parent table, whose first column is the referenced key. All
    columns are checked in one scan and one aggregation, instead of one join per parent.
    """
    references = rows.unpivot([], list(parents), "key_column", "key").withColumn(
        "held", F.lit(True)
    )
    parent_keys = {
        column: _ids(parent, parent.columns[0], "key")
        for column, parent in parents.items()
    }
    return (
        union_all([references, union_labelled("key_column", parent_keys)])
        .groupBy("key_column", "key")
        .agg(
            F.count("held").alias("rows"), F.count_if(F.isnull("held")).alias("members")
        )
    )
