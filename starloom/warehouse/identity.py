"""Identity resolution: link customer records from either source that represent the same person or company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import PERSONAL_EMAIL_PATTERN, folded
from starloom.operators.components import connected_components
from starloom.operators.frames import union_labelled
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.store import TableStore
from starloom.sources.systems import ORDERS, RENTAL, Source
from starloom.sources.table import Table

CUSTOMER_MASTERS = Table(
    "customer_masters",
    """source_system string NOT NULL, customer_id bigint NOT NULL, master_source string NOT NULL,
    master_id bigint NOT NULL, group_size bigint NOT NULL""",
)

# Shorter numbers are extensions or placeholders, which would match unrelated customers.
MIN_PHONE_DIGITS = 7


def contact_details(shop: Source, orders: Source) -> DataFrame:
    """Return all customer records with normalised ``email`` and ``phone``, set to null if unusable for matching."""
    phones = shop["address"].selectExpr("id AS address_id", "phone")
    contacts_by_system = {
        RENTAL.label: lookup(shop["customer"], phones, "address_id").select(
            "id", "email", "phone"
        ),
        ORDERS.label: orders["customer"].select("id", "phone"),
    }
    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    return union_labelled("source_system", contacts_by_system).select(
        "source_system",
        F.col("id").alias("customer_id"),
        F.when(F.col("email").rlike(PERSONAL_EMAIL_PATTERN), folded("email")).alias(
            "email"
        ),
        F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits).alias("phone"),
    )


def _with_first_matching_customers(contacts: DataFrame) -> DataFrame:
    """Add the lowest shop customer id matching each record's email (``one``) and phone number (``other``).

    ``first_holder`` is the lowest id with that phone number in any source, used when only companies have the number.
    """
    shop_customer_id = F.when(
        F.col("source_system") == RENTAL.label, F.col("customer_id")
    )
    min_id_by_email = contacts.groupBy("email").agg(F.min("customer_id").alias("one"))
    min_ids_by_phone = contacts.groupBy("phone").agg(
        F.min(shop_customer_id).alias("other"),
        F.min("customer_id").alias("first_holder"),
    )
    matches = lookup(
        lookup(contacts, min_id_by_email, "email"), min_ids_by_phone, "phone"
    )
    return matches.drop("email", "phone").withColumn("node", F.coalesce("one", "other"))


def resolve_identities(contacts: DataFrame) -> DataFrame:
    """Assign a master record and group size to each record from :func:`contact_details`.

    Each email or phone number is represented by its lowest shop customer id, which avoids pairwise matching. Only
    records with both can link two groups, so only those few are processed by the connected components algorithm.
    Companies have no email address and never link groups.
    """
    matches = materialize(
        _with_first_matching_customers(materialize(contacts, "contacts")), "anchors"
    )
    master_mapping = lookup(matches, connected_components(matches), "node").select(
        "source_system",
        "customer_id",
        F.when(F.isnull("node"), F.col("source_system"))
        .otherwise(RENTAL.label)
        .alias("master_source"),
        F.coalesce("component", "node", "first_holder", "customer_id").alias(
            "master_id"
        ),
    )
    master_columns = ["master_source", "master_id"]
    return lookup(
        master_mapping,
        master_mapping.groupBy(*master_columns).agg(F.count("*").alias("group_size")),
        master_columns,
    )


def customer_identity_resolution(
    spark: SparkSession, input_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the mapping from each customer record to the master record of its group.

    Records are grouped transitively by shared email address or phone number. The master is the shop customer with
    the lowest id, or the company with the lowest id if the group contains only companies.
    """
    extracts = Extracts(spark, input_dir)
    master_mapping = resolve_identities(
        contact_details(extracts.rental, extracts.orders)
    )
    return TableStore(spark, target).replace(CUSTOMER_MASTERS, master_mapping)
