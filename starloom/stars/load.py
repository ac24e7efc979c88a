"""Full rebuilds of the star schemas. Surrogate keys restart at 1 and are deterministic, so loads are idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import count_rows_by_label, union_all
from starloom.operators.lookups import count_key_references
from starloom.runtime.concurrency import map_concurrently, run_concurrently
from starloom.runtime.errors import LoadRefused
from starloom.sources.extracts import Extracts
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.sources.systems import Source
from starloom.sources.table import Table
from starloom.stars import tables
from starloom.stars.dimensions import Dimensions, build_dimension
from starloom.stars.facts import (
    ACTOR_CATEGORY,
    FILM_RENTALS,
    STARS,
    STORE_REVENUE,
    ResolvedFact,
    StarSchema,
)
from starloom.warehouse.calendar import with_calendar_attributes

_PURPOSE = "stars"


def _write_dimensions(
    txn: Transaction, shop: Source, dimensions: Sequence[Table]
) -> Dimensions:
    dimension_dfs = map_concurrently(
        txn.spark,
        lambda table: txn.replace(table, build_dimension(shop, table)),
        dimensions,
    )
    return dict(zip(dimensions, dimension_dfs))


def _resolve_star(txn: Transaction, shop: Source, star: StarSchema) -> ResolvedFact:
    return star.resolve(shop, _write_dimensions(txn, shop, star.dimensions))


def _write_fact(
    txn: Transaction, star: StarSchema, resolved_fact: ResolvedFact
) -> None:
    fact_df = txn.replace(star.fact, resolved_fact.rows)
    dimensions = {
        table.key: txn.read(table) for table in (tables.DIM_DATE, *star.dimensions)
    }
    if orphan := count_key_references(fact_df, dimensions).where("members = 0").first():
        raise LoadRefused(
            f"{star.fact.name} holds {orphan.key_column} {orphan.key}, which is in no dimension"
        )


def _write_quarantine(
    txn: Transaction, star: StarSchema, resolved_fact: ResolvedFact
) -> None:
    fact_name = star.fact.name
    txn.replace_slice(
        tables.QUARANTINE,
        fact_name,
        resolved_fact.rejected.withColumn("fact", F.lit(fact_name)),
    )


def load_stars(
    shop: Source, store: TableStore, stars: Sequence[StarSchema] = STARS
) -> Snapshot:
    """Overwrite the given star schemas' dimensions, then their facts, and commit after checking referential integrity.

    Rows that fail a mandatory lookup go to the quarantine table. Other star schemas in the store are unchanged.
    """
    with store.draft() as txn:
        txn.reserve_for(_PURPOSE)
        resolved_facts = map_concurrently(
            store.spark, partial(_resolve_star, txn, shop), stars
        )
        retained_date_keys = [
            txn.read(star.fact).select("date_key")
            for star in STARS
            if star not in stars
        ]
        date_keys = union_all(
            [*(fact.date_keys for fact in resolved_facts), *retained_date_keys]
        ).distinct()
        txn.replace(tables.DIM_DATE, with_calendar_attributes(date_keys))
        write_tasks = [
            partial(write_fn, txn, star, fact)
            for write_fn in (_write_fact, _write_quarantine)
            for star, fact in zip(stars, resolved_facts)
        ]
        run_concurrently(store.spark, *write_tasks)
    return txn


def get_star_table_stats(snapshot: Snapshot) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``max_key`` for each of the twelve star schema tables."""
    star_tables = [
        tables.DIM_DATE,
        *(table for star in STARS for table in (*star.dimensions, star.fact)),
    ]
    keys_by_table = {
        table.name: snapshot.read(table).select(table.key).toDF("key")
        for table in star_tables
    }
    return count_rows_by_label(
        "table_name", keys_by_table, F.max("key").alias("max_key")
    )


def star_schema_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild all three star schemas and return each table's row count and maximum key."""
    return get_star_table_stats(
        load_stars(Extracts(spark, folder).rental, TableStore(spark, target))
    )


def _load_single_star(
    star: StarSchema, spark: SparkSession, folder: str, target: str | None
) -> DataFrame:
    snapshot = load_stars(
        Extracts(spark, folder).rental, TableStore(spark, target), [star]
    )
    return snapshot.read(star.fact).drop(star.fact.key)


def star_store_revenue(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the store revenue star schema: each payment with its date, customer and staff member's store."""
    return _load_single_star(STORE_REVENUE, spark, folder, target)


def star_film_rentals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the film rentals star schema: each payment with its rental's film, store and inventory item."""
    return _load_single_star(FILM_RENTALS, spark, folder, target)


def star_actor_category(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the actor-category star schema: each of a film's actors paired with each of its categories."""
    return _load_single_star(ACTOR_CATEGORY, spark, folder, target)


def star_dim_store(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write both store dimensions, denormalizing address, city and country, and return ``dim_store``.

    Surrogate keys restart at 1, so this raises ``LoadRefused`` if facts in the target use the old keys.
    """
    with TableStore(spark, target).draft() as txn:
        txn.reserve_for(_PURPOSE)
        if txn.slices(STORE_REVENUE.fact) or txn.slices(FILM_RENTALS.fact):
            raise LoadRefused(
                "stored facts use the store keys; rebuild their stars instead"
            )
        store_dimensions = (tables.DIM_STORE, tables.DIM_STORE_RENTALS)
        return _write_dimensions(txn, Extracts(spark, folder).rental, store_dimensions)[
            tables.DIM_STORE
        ]
