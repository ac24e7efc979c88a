"""Write each source system's rows to the shared warehouse tables and manage their surrogate keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import write_with_count, write_with_metrics
from starloom.operators.keys import with_sequence
from starloom.operators.lookups import LookupOrigin, lookup
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import fits_broadcast
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import SourceSystem
from starloom.sources.table import Table
from starloom.warehouse.tables import DIMENSIONS

WAREHOUSE = "warehouse"

# Name of the property that stores the next unused surrogate key, per dimension and source system.
_NEXT_KEY_PROPERTY = "keys_unused_from/{}/{}"


class Load:
    """A single numbered warehouse load.

    Each source system's rows are stored in separate slices, so replacing them never reads or rewrites another
    system's. A member keeps its surrogate key as long as it remains in the source, and retired keys are never reused.
    """

    def __init__(self, transaction: Transaction):
        self.spark = transaction.spark
        self.draft = transaction
        self.number = transaction.marks["load_no"] = (
            transaction.marks.get("load_no", 0) + 1
        )
        self.rows_loaded: dict[tuple[Table, SourceSystem], int] = {}

    def stored(self, table: Table, system: SourceSystem) -> DataFrame:
        """Read the source system's rows from a table, including this load's uncommitted writes."""
        return self.draft.read(table, self._slices(table, system))

    def keyed(
        self,
        dimension: Table,
        system: SourceSystem,
        members: DataFrame,
        id_column: str = "id",
    ) -> DataFrame:
        """Assign surrogate keys to the members and rename ``id_column`` to ``source_id``.

        Existing members keep their stored key; new members get the next keys in id order. The join to the stored keys
        runs only once, because new keys are assigned from its materialized result.
        """
        members = members.withColumnRenamed(id_column, "source_id")
        if not self._slices(dimension, system):
            return self.newcomers(dimension, system, members)
        joined = self._join_stored(dimension, system, members, "left")
        is_new = F.isnull(dimension.key)
        joined, new_count = write_with_metrics(
            joined, partial(materialize, purpose="matched"), F.count_if(is_new)
        )
        if not new_count:
            return joined
        new_df = joined.where(is_new).drop(dimension.key)
        start = self.next_key(dimension, system)
        return with_sequence(
            new_df, dimension.key, ["source_id"], start, new_count
        ).unionByName(joined.where(~is_new))

    def newcomers(
        self,
        dimension: Table,
        system: SourceSystem,
        members: DataFrame,
        id_column: str = "id",
    ) -> DataFrame:
        """Like :meth:`keyed`, but return only the members that are not yet in the dimension."""
        members = members.withColumnRenamed(id_column, "source_id")
        if self._slices(dimension, system):
            members = self._join_stored(dimension, system, members, "left_anti")
        return with_sequence(
            members,
            dimension.key,
            ["source_id"],
            first=self.next_key(dimension, system),
        )

    def next_key(self, dimension: Table, system: SourceSystem) -> int:
        """Return the source system's next surrogate key, which is above every key it has ever assigned.

        Every write to the dimension records this high-water mark. Older warehouses have a legacy property that covers
        only retired keys, so their stored keys must also be scanned.
        """
        if recorded_key := self.draft.marks.get(
            _NEXT_KEY_PROPERTY.format(dimension.name, system.label)
        ):
            return recorded_key
        next_key = self.draft.marks.get(
            f"next_key/{dimension.name}/{system.label}", system.first_key
        )
        if self._slices(dimension, system):
            (max_key,) = (
                self.stored(dimension, system).agg(F.max(dimension.key)).first()
            )
            next_key = max(next_key, (max_key or 0) + 1)
        return next_key

    def replace(self, table: Table, system: SourceSystem, rows: DataFrame) -> DataFrame:
        """Overwrite the source system's rows, even if ``rows`` is empty, and return them as stored."""
        return self._write(table, system, rows, dropping=self._slices(table, system))

    def add(self, table: Table, system: SourceSystem, rows: DataFrame) -> DataFrame:
        """Append to the source system's rows and return the appended rows as stored."""
        return self._write(table, system, rows, dropping=[])

    def _write(
        self, table: Table, system: SourceSystem, rows: DataFrame, dropping: list[str]
    ) -> DataFrame:
        slice_name = f"{system.label}/{self.number}/{uuid.uuid4().hex}"
        output_df = rows.withColumns(
            {"source_system": F.lit(system.label), "load_no": F.lit(self.number)}
        )
        write = partial(self.draft.replace_slice, table, slice_name, dropping=dropping)
        if table in DIMENSIONS:
            next_key = self.next_key(table, system)
            stored_df, row_count, max_key = write_with_metrics(
                output_df, write, F.count("*"), F.max(table.key)
            )
            self.draft.marks[_NEXT_KEY_PROPERTY.format(table.name, system.label)] = max(
                next_key, (max_key or 0) + 1
            )
        else:
            stored_df, row_count = write_with_count(output_df, write)
        self.rows_loaded[table, system] = row_count
        return stored_df

    def _slices(self, table: Table, system: SourceSystem) -> list[str]:
        return [
            name
            for name in self.draft.slices(table)
            if name.startswith(f"{system.label}/")
        ]

    def _join_stored(
        self, dimension: Table, system: SourceSystem, members: DataFrame, how: str
    ) -> DataFrame:
        """Join members to their stored keys. As in :func:`with_key`, broadcast only if the whole dimension fits."""
        keys = self._stored_keys(dimension, system)
        can_broadcast = fits_broadcast(self.stored(dimension, system))
        return members.join(
            keys if can_broadcast else keys.hint("merge"), "source_id", how
        )

    def _stored_keys(self, dimension: Table, system: SourceSystem) -> DataFrame:
        return self.stored(dimension, system).select("source_id", dimension.key)


@contextmanager
def loading(store: TableStore, purpose: str = WAREHOUSE) -> Iterator[Load]:
    """Start the next load. Its tables are committed atomically when the block exits; on error nothing is committed."""
    with store.draft() as transaction:
        transaction.reserve_for(purpose)
        yield Load(transaction)


def with_key(
    rows: DataFrame,
    id_column: str,
    dimension: DataFrame,
    *attributes: str,
    how: str = "left",
    origin: LookupOrigin | None = None,
    few_per_member: bool = False,
) -> DataFrame:
    """Look up the surrogate key for the natural key in ``id_column``, using one source system's dimension rows.

    Spark estimates the key columns of a wide dimension at a tenth of its file size, so it broadcasts them far above
    the broadcast threshold. That is worthwhile when it avoids shuffling a large fact table, but not when there are
    few rows per member. With ``few_per_member``, the whole dimension must therefore fit within the threshold.
    """
    columns = [dimension.columns[0], *attributes]
    members = dimension.select("source_id", *columns).toDF(id_column, *columns)
    return lookup(
        rows,
        members,
        id_column,
        how,
        origin,
        may_broadcast=not few_per_member or fits_broadcast(dimension),
    )


def with_attributes(
    rows: DataFrame,
    dimension: DataFrame,
    origin: LookupOrigin | None = None,
    **attributes: str,
) -> DataFrame:
    """Join to a dimension on its surrogate key and add the attributes given as ``alias="column"``."""
    join_key = dimension.columns[0]
    return lookup(
        rows,
        dimension.select(join_key, *attributes.values()).toDF(join_key, *attributes),
        join_key,
        origin=origin,
    )
