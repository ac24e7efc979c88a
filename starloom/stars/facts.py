"""Star schema facts: resolve dimension keys for source rows and split them into valid and rejected rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.operators.frames import write_with_count, write_with_metrics
from starloom.operators.keys import with_sequence
from starloom.operators.lookups import lookup
from starloom.operators.skew import HotKeyProfile
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions
from starloom.sources.systems import Source
from starloom.sources.table import Table
from starloom.sources.views import deduplicate_payments
from starloom.stars import tables
from starloom.stars.dimensions import Dimensions, natural_key_column
from starloom.stars.rejections import (
    ACTOR_LINK_RULES,
    CATEGORY_LINK_RULES,
    FILM_PAYMENT_RULES,
    STORE_PAYMENT_RULES,
    RejectionRules,
)
from starloom.warehouse.calendar import create_date_keys_df

# Maximum number of fact rows exploded from one row. Larger counts are split into chunks and distributed across tasks.
REPEATS_PER_ROW = 10_000


def _with_dimension_key(
    df: DataFrame,
    dimensions: Dimensions,
    dimension: Table,
    how: str = "left",
    origin: HotKeyProfile | None = None,
) -> DataFrame:
    join_key = natural_key_column(dimension)
    return lookup(
        df, dimensions[dimension].select(join_key, dimension.key), join_key, how, origin
    )


def select_store_payment_columns(payments: DataFrame) -> DataFrame:
    """Select the payment columns required by the store revenue fact, without deduplicating."""
    date_key_col = date_key("payment_date").alias("date_key")
    return payments.select(
        "payment_id", date_key_col, "customer_id", "staff_id", "amount"
    )


def with_store_payment_keys(
    payments: DataFrame, staff: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Add the customer key and the staff member's store key to each payment. Unmatched keys are null."""
    staff_stores = staff.selectExpr("id AS staff_id", "store_id", "true AS is_staff")
    store_payments = lookup(
        payments,
        _with_dimension_key(staff_stores, dimensions, tables.DIM_STORE),
        "staff_id",
    )
    return _with_dimension_key(store_payments, dimensions, tables.DIM_CUSTOMER)


def get_store_payments(shop: Source, dimensions: Dimensions) -> DataFrame:
    """Return the deduplicated source payments with the keys added by :func:`with_store_payment_keys`."""
    return with_store_payment_keys(
        select_store_payment_columns(shop["payment"]).distinct(),
        shop["staff"],
        dimensions,
    )


def get_film_payments(shop: Source, dimensions: Dimensions) -> DataFrame:
    """Return payments that join to a film via rental and inventory, with their film, inventory and store keys."""
    inventory = _with_dimension_key(
        dimensions[tables.DIM_INVENTORY], dimensions, tables.DIM_FILM, "inner"
    )
    inventory = _with_dimension_key(inventory, dimensions, tables.DIM_STORE_RENTALS)
    payments = deduplicate_payments(
        shop["payment"], date_key("payment_date").alias("date_key"), "rental_id"
    )
    rental_payments = lookup(
        payments,
        shop["rental"].select("rental_id", "inventory_id"),
        "rental_id",
        "inner",
    )
    return lookup(rental_payments, inventory, "inventory_id", "inner").drop(
        "rental_id", "inventory_id", "film_id"
    )


def get_film_links(shop: Source, dimensions: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Return the film-actor and film-category links with both dimension keys. Unmatched keys are null."""

    def with_link_keys(links: DataFrame, linked_dimension: Table) -> DataFrame:
        origin = HotKeyProfile(
            links,
            natural_key_column(linked_dimension),
            natural_key_column(tables.DIM_FILM_ACTOR),
        )
        keyed_links = _with_dimension_key(
            links, dimensions, linked_dimension, origin=origin
        )
        return _with_dimension_key(
            keyed_links, dimensions, tables.DIM_FILM_ACTOR, origin=origin
        )

    return with_link_keys(shop["film_actor"], tables.DIM_ACTOR), with_link_keys(
        shop["film_category"], tables.DIM_CATEGORY
    )


@dataclass(frozen=True)
class ResolvedFact:
    """Fact ``rows`` with surrogate keys, the ``date_keys`` they reference, and the ``rejected`` source rows."""

    rows: DataFrame
    date_keys: DataFrame
    rejected: DataFrame


def _resolve_payments(
    payments: DataFrame, fact: Table, rules: RejectionRules
) -> ResolvedFact:
    is_valid = ~rules.is_rejected()
    metrics = F.count_if(is_valid), F.collect_set(F.when(is_valid, F.col("date_key")))
    payments, valid_count, date_keys = write_with_metrics(
        payments, partial(materialize, purpose=fact.name), *metrics
    )
    keyed_df = with_sequence(
        rules.passed(payments), fact.key, ["payment_id"], size=valid_count
    )
    return ResolvedFact(
        keyed_df,
        create_date_keys_df(payments.sparkSession, date_keys),
        rules.rejected(payments),
    )


def _resolve_store_revenue(shop: Source, dimensions: Dimensions) -> ResolvedFact:
    return _resolve_payments(
        get_store_payments(shop, dimensions),
        tables.FACT_STORE_REVENUE,
        STORE_PAYMENT_RULES,
    )


def _resolve_film_rentals(shop: Source, dimensions: Dimensions) -> ResolvedFact:
    payments = get_film_payments(shop, dimensions).withColumn(
        "rental_duration_minutes", F.lit(tables.RENTAL_MINUTES)
    )
    return _resolve_payments(payments, tables.FACT_FILM_RENTALS, FILM_PAYMENT_RULES)


def _explode_repeats(df: DataFrame) -> DataFrame:
    """Replicate each row ``repeats`` times, adding a 1-based ``repeat`` index."""
    chunks = df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "repeats", F.lit(REPEATS_PER_ROW)))
    )
    chunk_end = F.least("repeats", F.col("first") + (REPEATS_PER_ROW - 1))
    repartitioned_df = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned_df.withColumn(
        "repeat", F.explode(F.sequence("first", chunk_end))
    ).drop("first", "repeats")


def _resolve_actor_category(shop: Source, dimensions: Dimensions) -> ResolvedFact:
    """Build the actor-category fact at a grain of one row per pair of a film's actor and category links.

    Duplicate links are pre-aggregated into counts, so the join fans out to at most one row per category for each
    film-actor pair, and there are few categories. Duplicates are restored after the join, evenly across tasks.
    """
    actor_links, category_links = get_film_links(shop, dimensions)
    actor_counts = (
        ACTOR_LINK_RULES.passed(actor_links)
        .groupBy("film_key", "actor_key")
        .agg(F.count("*").alias("roles"))
    )
    category_counts = (
        CATEGORY_LINK_RULES.passed(category_links)
        .groupBy("film_key", "category_key")
        .agg(F.count("*").alias("listings"))
    )

    grain = ["film_key", "actor_key", "category_key"]
    pair_counts = lookup(actor_counts, category_counts, "film_key", "inner").selectExpr(
        *grain, "roles * listings AS repeats"
    )
    # Assign keys in hash order so that a film with many actors does not skew a single range partition.
    hashed_df = _explode_repeats(pair_counts).select(
        F.xxhash64(*grain, "repeat").alias("place"), *grain
    )
    materialized_df, row_count = write_with_count(
        hashed_df, partial(materialize, purpose="castings")
    )
    keyed_df = with_sequence(
        materialized_df,
        tables.FACT_ACTOR_CATEGORY.key,
        ["place", *grain],
        size=row_count,
    )
    return ResolvedFact(
        keyed_df.withColumn("date_key", F.lit(tables.CASTING_DATE_KEY)),
        create_date_keys_df(materialized_df.sparkSession, [tables.CASTING_DATE_KEY]),
        ACTOR_LINK_RULES.rejected(actor_links).union(
            CATEGORY_LINK_RULES.rejected(category_links)
        ),
    )


@dataclass(frozen=True)
class StarSchema:
    """A fact table, its non-date dimensions, and the function that builds its rows from the source."""

    fact: Table
    dimensions: tuple[Table, ...]
    resolve: Callable[[Source, Dimensions], ResolvedFact]


STORE_REVENUE = StarSchema(
    tables.FACT_STORE_REVENUE,
    (tables.DIM_STORE, tables.DIM_CUSTOMER),
    _resolve_store_revenue,
)
FILM_RENTALS = StarSchema(
    tables.FACT_FILM_RENTALS,
    (tables.DIM_FILM, tables.DIM_STORE_RENTALS, tables.DIM_INVENTORY),
    _resolve_film_rentals,
)
ACTOR_CATEGORY = StarSchema(
    tables.FACT_ACTOR_CATEGORY,
    (tables.DIM_ACTOR, tables.DIM_CATEGORY, tables.DIM_FILM_ACTOR),
    _resolve_actor_category,
)
STARS = (STORE_REVENUE, FILM_RENTALS, ACTOR_CATEGORY)
