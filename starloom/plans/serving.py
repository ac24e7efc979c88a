"""Nightly refresh of the serving layer that analysts query."""

from __future__ import annotations

from collections.abc import Mapping

from starloom.functions.money import Discount
from starloom.marts.refresh import refresh_marts
from starloom.sources.catalog import publish_views
from starloom.sources.store import TableStore
from starloom.sources.systems import Source, SourceSystem
from starloom.warehouse.loads import load_warehouse


def refresh_and_publish(
    store: TableStore, sources: Mapping[SourceSystem, Source], database: str
) -> list[str]:
    """Load the sources and refresh the marts. Once both succeed, point the views in ``database`` at the new data."""
    load_warehouse(store, sources)
    refresh_marts(store, Discount.FRACTION)
    return publish_views(store.snapshot(), database)
