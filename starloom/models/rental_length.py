"""Rental duration prediction from the rental terms and the customer's history.

Log duration is modelled as a global mean plus one effect per feature group. Transforming back to days gives
approximately the median duration, which minimizes absolute error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import start_of_day
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.systems import Source

PREDICTION_START_DATE = date(2024, 1, 1)

# Order matters: each feature group is fitted to the residuals of the previous ones.
FEATURE_GROUPS = (("allowed_days",), ("allowed_days", "weekday"), ("customer_id",))

# Pseudo-count that shrinks each group's effect toward zero, so that a few outliers cannot dominate it.
PRIOR_RENTALS = 2

_SECONDS_PER_DAY = 86400.0


def build_rental_features(source: Source) -> DataFrame:
    """Return dated rentals with their features and ``actual_days``, which is null without a valid return date."""
    inventory = lookup(
        source["inventory"],
        source["film"].select("film_id", "rental_duration"),
        "film_id",
        "inner",
    )
    duration_seconds = (F.col("return_date") - F.col("rental_date")).cast(
        "decimal(18,6)"
    )
    return lookup(
        source["rental"].where("rental_date IS NOT NULL"), inventory, "inventory_id"
    ).select(
        "rental_id",
        "rental_date",
        "return_date",
        "customer_id",
        F.coalesce("rental_duration", F.lit(-1)).alias("allowed_days"),
        F.weekday("rental_date").alias("weekday"),
        F.when(duration_seconds >= 0, duration_seconds / _SECONDS_PER_DAY).alias(
            "actual_days"
        ),
    )


@dataclass(frozen=True)
class RentalDurationModel:
    """Additive model of log duration, with a global mean and one ``effect`` table per feature group."""

    mean: float
    effects: Sequence[DataFrame] = ()

    @classmethod
    def fit(cls, rentals: DataFrame) -> RentalDurationModel:
        """Fit the model to rows from :func:`build_rental_features`. ``actual_days`` must not be null."""
        log_duration = F.log1p("actual_days")
        shrunk_residual = F.sum(log_duration - F.col("expected")) / (
            F.count("*") + PRIOR_RENTALS
        )
        model = cls(rentals.agg(F.avg(log_duration)).first()[0] or 0.0)
        for group_cols in FEATURE_GROUPS:
            effects = (
                model._expect(rentals)
                .groupBy(*group_cols)
                .agg(shrunk_residual.alias("effect"))
            )
            model = cls(model.mean, (*model.effects, materialize(effects, "effects")))
        return model

    def predict(self, rentals: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Groups not seen in training have zero effect."""
        days = F.greatest(F.expm1("expected"), F.lit(0.0))
        return (
            self._expect(rentals)
            .withColumn("predicted_days", F.round(days, 6))
            .drop("expected")
        )

    def _expect(self, rentals: DataFrame) -> DataFrame:
        rentals = rentals.withColumn("expected", F.lit(self.mean))
        for group_cols, effects in zip(FEATURE_GROUPS, self.effects):
            rentals = lookup(rentals, effects, list(group_cols))
            rentals = rentals.withColumn(
                "expected", F.col("expected") + F.zeroifnull("effect")
            ).drop("effect")
        return rentals


def rental_length_model(
    spark: SparkSession, folder: str, start: date = PREDICTION_START_DATE
) -> DataFrame:
    """Predict the duration of rentals from ``start`` onward, training only on rentals returned before that date."""
    rentals = materialize(
        build_rental_features(Extracts(spark, folder).rental), "rental-features"
    )
    model = RentalDurationModel.fit(
        rentals.where(
            F.isnotnull("actual_days") & (F.col("return_date") < start_of_day(start))
        )
    )
    predictions = model.predict(
        rentals.where(F.col("rental_date") >= start_of_day(start))
    )
    return predictions.select("rental_id", "actual_days", "predicted_days")
