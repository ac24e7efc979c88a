"""Descriptive reports on the rental business.

Payments and rentals are pre-aggregated at each level (rental, inventory item, film, store), so a popular item or
film contributes only one row to the next join. Names are grouped using the source database's collation, which
ignores case and trailing spaces. Each group is labelled with its lexicographically smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import integer_divide, sum_columns
from starloom.functions.dates import seconds_between, year_and_month
from starloom.functions.money import cents, round_to_cents_or_null
from starloom.functions.text import folded
from starloom.operators.frames import union_all
from starloom.operators.lookups import filter_matched, lookup
from starloom.sources.extracts import Extracts
from starloom.sources.systems import Source
from starloom.sources.views import (
    denormalize_addresses,
    sum_payments_by_rental,
    deduplicate_payments,
)

MINUTES_PER_DAY = 1440


def _sum_payments_by_inventory(source: Source) -> DataFrame:
    """Return the inventory rows that have payments, with their total ``amount``."""
    rentals = sum_payments_by_rental(source["payment"]).join(
        source["rental"], "rental_id"
    )
    return (
        rentals.groupBy("inventory_id")
        .agg(*sum_columns("amount"))
        .join(source["inventory"], "inventory_id")
    )


def _get_film_categories(source: Source) -> DataFrame:
    """Return film-category pairs with their ``category_name`` and row count (``links``), excluding orphaned links."""
    link_counts = (
        source["film_category"]
        .groupBy("film_id", "category_id")
        .agg(F.count("*").alias("links"))
    )
    categories = source["category"].selectExpr(
        "id AS category_id", "name AS category_name"
    )
    return filter_matched(
        lookup(link_counts, categories, "category_id", "inner"),
        "film_id",
        source["film"],
        "film_id",
    )


def business_scale_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all customers and films.

    Includes inactive customers, duplicate sign-ups and films with no inventory.
    """
    source = Extracts(spark, folder).rental
    entities = union_all(
        [
            source["customer"].selectExpr("1 AS customer"),
            source["film"].selectExpr("1 AS film"),
        ]
    )
    return entities.agg(
        F.count("customer").alias("total_customers"),
        F.count("film").alias("total_films"),
    )


def actor_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count film appearances per actor, in descending order.

    Actors who share a name stay separate. Every link with a non-null film id counts, including duplicates and orphans.
    """
    source = Extracts(spark, folder).rental
    film_counts = (
        source["film_actor"]
        .groupBy("actor_id")
        .agg(F.count("film_id").alias("film_count"))
    )
    actors = (
        source["actor"]
        .withColumnRenamed("id", "actor_id")
        .join(film_counts, "actor_id")
    )
    # The id tiebreaker avoids skew: without it, a single task would sort all actors with the same count.
    return actors.orderBy(F.desc("film_count"), "actor_id")


def customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per country, in descending order.

    Customers with no matching address, city or country are excluded.
    """
    source = Extracts(spark, folder).rental
    customers = lookup(
        source["customer"],
        denormalize_addresses(source, "inner"),
        "address_id",
        "inner",
        origin=source["customer"],
    )
    counts_by_raw_name = customers.groupBy("country").count()
    return (
        counts_by_raw_name.groupBy(folded("country"))
        .agg(F.min("country").alias("country"), F.sum("count").alias("customer_count"))
        .select("country", "customer_count")
        .orderBy(F.desc("customer_count"), "country")
    )


def store_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's address, city and country, excluding stores where any of them is unmatched."""
    source = Extracts(spark, folder).rental
    stores = lookup(
        source["store"], denormalize_addresses(source, "inner"), "address_id", "inner"
    )
    return stores.selectExpr("id AS store_id", "address", "district", "city", "country")


def sales_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sum payments by the store that owns the rented inventory item, in descending order.

    Payments with no matching store are excluded. :func:`store_attribution_gap` shows how the totals change when
    payments are attributed to the staff member's store instead.
    """
    source = Extracts(spark, folder).rental
    return (
        _sum_payments_by_inventory(source)
        .groupBy("store_id")
        .agg(round_to_cents_or_null(F.sum("amount")).alias("total_sales"))
        .join(source["store"].selectExpr("id AS store_id"), "store_id")
        .orderBy(F.desc("total_sales"), "store_id")
    )


def rental_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest rental timestamps."""
    rentals = Extracts(spark, folder).rental["rental"]
    return rentals.agg(
        F.min("rental_date").alias("earliest_rental"),
        F.max("rental_date").alias("latest_rental"),
    )


def rentals_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count rentals per month. Rentals with a null date form a separate group, sorted first."""
    rentals_by_month = (
        Extracts(spark, folder).rental["rental"].groupBy(*year_and_month("rental_date"))
    )
    return rentals_by_month.agg(F.count("*").alias("rental_count")).orderBy(
        "year", "month"
    )


def total_rental_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all deduplicated payments, including refunds.

    Payments with no date or no matching rental are included. The total is null if there are no non-null amounts.
    """
    payments = deduplicate_payments(Extracts(spark, folder).rental["payment"], "amount")
    return payments.agg(round_to_cents_or_null(F.sum("amount")).alias("total_revenue"))


def revenue_per_film_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue per film category, highest first. A payment counts in full for each category link of its film."""
    source = Extracts(spark, folder).rental
    revenue_by_raw_name = (
        _sum_payments_by_inventory(source)
        .groupBy("film_id")
        .agg(round_to_cents_or_null(F.sum("amount")).alias("amount"))
        .join(_get_film_categories(source), "film_id")
        .groupBy("category_name")
        .agg(F.sum(F.col("amount") * F.col("links")).alias("amount"))
    )
    return (
        revenue_by_raw_name.groupBy(folded("category_name"))
        .agg(
            F.min("category_name").alias("category_name"),
            round_to_cents_or_null(F.sum("amount")).alias("total_revenue"),
        )
        .select("category_name", "total_revenue")
        .orderBy(F.desc("total_revenue"), "category_name")
    )


def actor_category_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count films per actor name and category, including duplicate links. Actors who share a name are merged."""
    source = Extracts(spark, folder).rental
    name_columns = ["first_name", "last_name", "category_name"]
    return (
        lookup(
            source["film_actor"],
            _get_film_categories(source),
            "film_id",
            "inner",
            origin=source["film_actor"],
        )
        .groupBy("actor_id", "category_name")
        .agg(*sum_columns("links"))
        .join(source["actor"].withColumnRenamed("id", "actor_id"), "actor_id")
        .groupBy(*(folded(name).alias(f"folded_{name}") for name in name_columns))
        .agg(
            *(F.min(name).alias(name) for name in name_columns),
            F.sum("links").alias("film_count"),
        )
        .orderBy("folded_first_name", "folded_last_name", F.desc("film_count"))
        .select(*name_columns, "film_count")
    )


def store_attribution_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's revenue attributed by inventory item, by staff member, and where both agree.

    The sales report uses the inventory item's store, while the revenue star schema uses the store of the staff
    member who took the payment; ``gap`` is the difference. Stores without payments show zeros.
    """
    source = Extracts(spark, folder).rental
    methods = ["via_inventory", "via_staff", "via_both"]
    attributed_revenue = (
        deduplicate_payments(source["payment"], "rental_id", "staff_id", "amount")
        .transform(
            lookup,
            source["staff"].selectExpr("id AS staff_id", "store_id AS via_staff"),
            "staff_id",
        )
        .transform(
            lookup, source["rental"].select("rental_id", "inventory_id"), "rental_id"
        )
        .transform(
            lookup,
            source["inventory"].selectExpr("inventory_id", "store_id AS via_inventory"),
            "inventory_id",
        )
        .withColumn(
            "via_both",
            F.when(F.col("via_staff") == F.col("via_inventory"), F.col("via_staff")),
        )
        .unpivot("amount", methods, "way", "store_id")
        .groupBy("store_id")
        .agg(
            *(
                F.sum(F.when(F.col("way") == method, F.col("amount"))).alias(method)
                for method in methods
            )
        )
    )
    return (
        source["store"]
        .selectExpr("id AS store_id")
        .join(attributed_revenue, "store_id", "left")
        .withColumns({method: cents(method) for method in methods})
        .withColumn("gap", cents(F.col("via_staff") - F.col("via_inventory")))
    )


def rental_duration_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual rental durations and overdue return counts per film category and year.

    The rentals star schema has only a placeholder for this. Durations are in whole minutes and exclude returns
    dated before the rental. A rental counts once in each distinct category of its film.
    """
    source = Extracts(spark, folder).rental
    inventory = lookup(
        source["inventory"],
        source["film"].select("film_id", "rental_duration"),
        "film_id",
        "inner",
    )
    has_valid_return = F.col("return_date") >= F.col("rental_date")
    allowed_minutes = F.col("rental_duration").cast("bigint") * MINUTES_PER_DAY
    film_stats = (
        lookup(
            source["rental"].where("rental_date IS NOT NULL"),
            inventory,
            "inventory_id",
            "inner",
        )
        .withColumn(
            "minutes",
            F.when(
                has_valid_return,
                integer_divide(seconds_between("rental_date", "return_date"), 60),
            ),
        )
        .groupBy("film_id", F.year("rental_date").alias("year"))
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(F.isnull("return_date")).alias("not_returned"),
            F.count("minutes").alias("measured"),
            F.sum("minutes").alias("all_minutes"),
            F.max("minutes").alias("max_minutes"),
            F.count_if(F.col("minutes") > allowed_minutes).alias("overdue"),
        )
    )
    return (
        film_stats.join(_get_film_categories(source), "film_id")
        .groupBy("category_id", "year")
        .agg(
            *sum_columns("rentals", "not_returned"),
            F.try_divide(F.sum("all_minutes"), F.sum("measured")).alias("avg_minutes"),
            F.max("max_minutes").alias("max_minutes"),
            *sum_columns("overdue"),
        )
    )
