"""Rules for rejecting source rows that cannot be loaded into a fact table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import any_of


class RejectionReason(NamedTuple):
    """A named SQL rejection condition, evaluated after key lookups, and the column holding the unmatched id, if any."""

    name: str
    condition: str
    missing_id: str | None = None

    def finding(self) -> Column:
        """Return a struct of ``reason`` and ``missing_id`` where the condition is true, and null otherwise."""
        missing_id = (
            F.col(self.missing_id) if self.missing_id else F.lit(None).cast("bigint")
        )
        violation = F.struct(
            F.lit(self.name).alias("reason"), missing_id.alias("missing_id")
        )
        return F.when(F.expr(self.condition), violation)


NO_DATE = RejectionReason("no_date", "date_key IS NULL")
UNKNOWN_CUSTOMER = RejectionReason(
    "unknown_customer", "customer_key IS NULL", "customer_id"
)
UNKNOWN_STAFF = RejectionReason("unknown_staff", "is_staff IS NULL", "staff_id")
UNKNOWN_STAFF_STORE = RejectionReason(
    "unknown_staff_store", "is_staff AND store_key IS NULL", "store_id"
)
UNKNOWN_INVENTORY_STORE = RejectionReason(
    "unknown_inventory_store", "store_key IS NULL", "store_id"
)
UNKNOWN_FILM = RejectionReason("unknown_film", "film_key IS NULL", "film_id")
UNKNOWN_ACTOR = RejectionReason("unknown_actor", "actor_key IS NULL", "actor_id")
UNKNOWN_CATEGORY = RejectionReason(
    "unknown_category", "category_key IS NULL", "category_id"
)


class RejectionRules(NamedTuple):
    """Rejection rules for one source ``collection``, whose rows are identified by the column named in ``source_id``."""

    collection: str
    source_id: str
    reasons: tuple[RejectionReason, ...]

    def only(self, *reasons: RejectionReason) -> RejectionRules:
        """Return a copy that checks only the given rejection reasons."""
        return self._replace(reasons=reasons)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no rejection condition."""
        return df.where(~self.is_rejected())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return one row per violation, with ``collection``, ``source_id``, ``reason`` and ``missing_id``."""
        violations = F.inline(F.array(*(reason.finding() for reason in self.reasons)))
        return (
            df.where(self.is_rejected())
            .select(
                F.lit(self.collection).alias("collection"),
                F.col(self.source_id).alias("source_id"),
                violations,
            )
            .where("reason IS NOT NULL")
        )

    def is_rejected(self) -> Column:
        """Return a boolean column that is true when any rejection condition matches."""
        return any_of(F.expr(reason.condition) for reason in self.reasons)


STORE_PAYMENT_RULES = RejectionRules(
    "payment",
    "payment_id",
    (NO_DATE, UNKNOWN_CUSTOMER, UNKNOWN_STAFF, UNKNOWN_STAFF_STORE),
)
FILM_PAYMENT_RULES = RejectionRules(
    "payment", "payment_id", (NO_DATE, UNKNOWN_INVENTORY_STORE)
)
ACTOR_LINK_RULES = RejectionRules("film_actor", "id", (UNKNOWN_FILM, UNKNOWN_ACTOR))
CATEGORY_LINK_RULES = RejectionRules(
    "film_category", "id", (UNKNOWN_FILM, UNKNOWN_CATEGORY)
)
