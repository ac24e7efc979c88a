"""Data quality checks to run on the rental source before loading the star schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.governance.runs import Run, RunLog
from starloom.operators.frames import union_all, union_labelled
from starloom.operators.lookups import filter_matched
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import Source
from starloom.stars import facts, rejections, tables
from starloom.stars.dimensions import (
    build_natural_key_dimensions,
    natural_key_column,
    members,
)
from starloom.stars.load import load_stars


def find_lookup_violations(source: Source) -> DataFrame:
    """Return the rows that a load would quarantine, with all applicable rejection reasons.

    Rows that would not produce a fact row anyway, such as links to an unknown film, are not violations.
    """
    dimensions = build_natural_key_dimensions(
        source, (table for star in facts.STARS for table in star.dimensions)
    )
    actor_links, category_links = (
        links.where("film_key IS NOT NULL")
        for links in facts.get_film_links(source, dimensions)
    )
    categorized_actor_links = filter_matched(
        actor_links,
        "film_id",
        source["film_category"].select("film_id").distinct(),
        "film_id",
    )
    store_payments = facts.get_store_payments(source, dimensions)
    film_payments = facts.get_film_payments(source, dimensions)
    return union_all(
        [
            rejections.STORE_PAYMENT_RULES.rejected(store_payments),
            rejections.FILM_PAYMENT_RULES.only(
                rejections.UNKNOWN_INVENTORY_STORE
            ).rejected(film_payments),
            rejections.CATEGORY_LINK_RULES.only(rejections.UNKNOWN_CATEGORY).rejected(
                category_links
            ),
            rejections.ACTOR_LINK_RULES.only(rejections.UNKNOWN_ACTOR).rejected(
                categorized_actor_links
            ),
        ]
    )


def load_stars_strictly(source: Source, store: TableStore) -> Run:
    """In a logged run, write the :func:`find_lookup_violations` result and load the star schemas only if it is empty."""
    with RunLog(store).run("Strict_Star_Load") as run:
        run.records_rejected = store.replace(
            tables.LOOKUP_VIOLATIONS, find_lookup_violations(source)
        ).count()
        if run.records_rejected:
            run.abort(
                f"Nothing was published: {run.records_rejected} mandatory lookups failed."
            )
        else:
            load_stars(source, store)
    return run


def star_strict_lookup_check(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Attempt a strict star schema load and return the rows that block it due to a missing parent or date."""
    store = TableStore(spark, target)
    load_stars_strictly(Extracts(spark, folder).rental, store)
    return store.read(tables.LOOKUP_VIOLATIONS)


def star_column_length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find source strings that exceed the star schemas' column length limits, ignoring trailing spaces.

    The stored files do not enforce length limits, but a database would reject these rows on export.
    """
    source = Extracts(spark, folder).rental
    lengths_by_table = {}
    for table, limits in tables.TEXT_LIMITS.items():
        unpivoted_df = members(source, table).unpivot(
            natural_key_column(table), list(limits), "column_name", "text"
        )
        max_length_map = F.map_from_arrays(
            F.lit(list(limits)), F.lit(list(limits.values()))
        )
        lengths_by_table[table.name] = unpivoted_df.select(
            "column_name",
            F.col(natural_key_column(table)).alias("source_id"),
            F.char_length(F.rtrim("text")).alias("value_length"),
            max_length_map[F.col("column_name")].alias("max_length"),
        )
    return union_labelled("table_name", lengths_by_table).where(
        "value_length > max_length"
    )
