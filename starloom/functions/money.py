"""Monetary calculations. Amounts are aggregated as exact decimals and rounded to cents only once, at the end."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, as_column


class Discount(Enum):
    """How a mart interprets an order line's discount."""

    FRACTION = "fraction"
    AMOUNT = "amount"
    IGNORED = "ignored"


def line_revenue(discount_mode: Discount = Discount.FRACTION) -> Column:
    """Compute an order line's revenue. The result is null if any input required by the discount mode is null."""
    gross = F.col("unit_price") * F.col("quantity")
    if discount_mode is Discount.FRACTION:
        return gross * (1 - F.col("discount"))
    if discount_mode is Discount.AMOUNT:
        return gross - F.col("discount")
    return gross


def line_discount(discount_mode: Discount) -> Column:
    """Compute an order line's discount: a share of gross revenue in ``FRACTION`` mode, otherwise the raw value."""
    if discount_mode is Discount.FRACTION:
        return line_revenue(Discount.IGNORED) * F.col("discount")
    return F.col("discount")


def round_to_cents_or_null(amount: ColumnOrName) -> Column:
    """Round an exact amount to cents (half away from zero), preserving nulls."""
    return as_column(amount).cast("decimal(18,2)")


def cents(amount: ColumnOrName) -> Column:
    """Round an exact amount to cents (half away from zero), treating null as 0."""
    return round_to_cents_or_null(F.zeroifnull(amount))
