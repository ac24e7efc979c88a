"""Monthly revenue forecast per product category, using a linear trend with multiplicative seasonality.

Seasonal factors are pooled across categories, because one category has too few observations per calendar month.
Each category has its own level, and its growth rate is the average of its own rate and the pooled rate.

All historical months are used for training, downweighted by age and by residual size, so neither a month of bad dates
nor one huge order distorts the trend. Shrinkage of the trend and seasonality decreases smoothly as history grows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import to_month_index, year_and_month_from_index
from starloom.functions.money import cents, line_revenue
from starloom.operators.frames import create_literal_df
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.systems import Source
from starloom.sources.views import get_categorized_products, get_dated_lines

FORECAST_START_DATE = date(2024, 7, 1)
FORECAST_MONTHS = 6

# Age at which a month has half the weight of the latest month.
HALF_LIFE_MONTHS = 60

# A month whose revenue deviates from the fit by this factor keeps a quarter of its weight.
OUTLIER_FACTOR = 2.0

# Months of history at which the fitted trend and seasonality get a credibility weight of about two thirds.
MONTHS_FOR_TREND, MONTHS_FOR_SEASONS = 6, 16

_FIT_ITERATIONS = 30


@dataclass(frozen=True)
class SeasonalTrendModel:
    """Parameters shared by all categories: monthly weights, seasonal factors and the monthly growth rate.

    The weights sum to 1. ``trend_trust`` is the credibility weight of the fitted trend, based on the history length.
    """

    weights: np.ndarray
    seasons: np.ndarray
    growth: float
    trend_trust: float


def _credibility_weight(months: float, scale_months: int) -> float:
    return float(1 - np.exp(-((months / scale_months) ** 3)))


def _slope_weights(months: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the coefficient of each month's value in the weighted least-squares slope."""
    offsets = months - weights @ months
    return weights * offsets / max(weights @ offsets**2, 0.25)


def fit_seasonal_trend(months: np.ndarray, revenue: np.ndarray) -> SeasonalTrendModel:
    """Iteratively fit weights, trend and seasonality to total monthly revenue, indexed from January of year 0."""
    recency = 0.5 ** ((months.max() - months) / HALF_LIFE_MONTHS)
    clipped_revenue = np.maximum(revenue, 0.01)
    median = np.quantile(
        clipped_revenue,
        0.5,
        weights=recency * np.sqrt(clipped_revenue),
        method="inverted_cdf",
    )
    trend, seasonality = np.full(len(months), median), np.ones(12)
    for _ in range(_FIT_ITERATIONS):
        residuals = np.log(
            clipped_revenue / np.maximum(trend * seasonality[months % 12], 0.01)
        ) / np.log(OUTLIER_FACTOR)
        robust_weights = 1 / (1 + residuals**2) ** 2
        weights = recency * robust_weights / (recency @ robust_weights)
        deseasonalized = revenue / seasonality[months % 12]
        level = weights @ deseasonalized
        slope = _slope_weights(months, weights) @ deseasonalized
        trend = level + slope * (months - weights @ months)

        observed, expected = (
            np.bincount(months % 12, weights * values, 12)
            for values in (revenue, trend)
        )
        factors = np.divide(
            observed, expected, out=np.ones(12), where=(observed > 0) & (expected > 0)
        )
        support = np.minimum(np.bincount(months % 12, robust_weights, 12), 1)
        seasonality = factors ** (
            support * _credibility_weight(robust_weights.sum(), MONTHS_FOR_SEASONS)
        )
    growth = float(slope / level) if level > 0 else 0.0
    return SeasonalTrendModel(
        weights,
        seasonality,
        growth,
        _credibility_weight(robust_weights.sum(), MONTHS_FOR_TREND),
    )


def forecast(history: DataFrame, start_month: int, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months per category, starting at month index ``start_month``.

    ``history`` comes from :func:`aggregate_monthly_category_revenue`. Only monthly totals are collected to the
    driver. Each category's trend is fitted by closed-form least squares.
    """
    totals = history.groupBy("month_no").agg(F.sum("revenue").cast("double")).collect()
    months, revenue = map(np.array, zip(*sorted(totals) or [(start_month, 0.0)]))
    model = fit_seasonal_trend(months, revenue)
    weight_records = [
        {"month_no": month, "in_level": level_weight, "in_slope": slope_weight}
        for month, level_weight, slope_weight in zip(
            months.tolist(), model.weights, _slope_weights(months, model.weights)
        )
    ]
    weights = create_literal_df(
        history.sparkSession,
        weight_records,
        "month_no int, in_level double, in_slope double",
    )

    # Months without sales have no row for the category, which is equivalent to zero revenue in these sums.
    seasonal_factor = F.get(F.lit(model.seasons.tolist()), F.col("month_no") % 12)
    level, category_slope = (
        F.sum(F.col("revenue") / seasonal_factor * F.col(name))
        for name in ("in_level", "in_slope")
    )
    slope = model.trend_trust * (category_slope + level * model.growth) / 2
    offset = F.col("month_no") - float(model.weights @ months)
    predicted = F.greatest(
        (F.col("level") + F.col("slope") * offset) * seasonal_factor, F.lit(0.0)
    )
    return (
        history.join(weights, "month_no")
        .groupBy("category_id")
        .agg(level.alias("level"), slope.alias("slope"))
        .withColumn(
            "month_no",
            F.explode(F.sequence(F.lit(start_month), F.lit(start_month + horizon - 1))),
        )
        .select("category_id", "month_no", F.round(predicted, 2).alias("forecast"))
    )


def aggregate_monthly_category_revenue(orders: Source) -> DataFrame:
    """Return the total ``revenue`` for each ``category_id`` and ``month_no`` with sales."""
    return (
        lookup(
            get_dated_lines(orders),
            get_categorized_products(orders),
            "product_id",
            "inner",
            origin=orders["order_detail"],
        )
        .groupBy(
            "category_id",
            to_month_index(F.col("year"), F.col("month")).alias("month_no"),
        )
        .agg(cents(F.sum(line_revenue())).alias("revenue"))
    )


def category_revenue_forecast(
    spark: SparkSession,
    folder: str,
    start: date = FORECAST_START_DATE,
    months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Return forecast and actual revenue per category from the month of ``start`` onward.

    The model is trained on earlier months only.
    """
    monthly_revenue = materialize(
        aggregate_monthly_category_revenue(Extracts(spark, folder).orders),
        "category-months",
    )
    start_month = to_month_index(start.year, start.month)
    return (
        forecast(
            monthly_revenue.where(F.col("month_no") < start_month), start_month, months
        )
        .join(monthly_revenue, ["category_id", "month_no"], "left")
        .select(
            "category_id",
            *year_and_month_from_index("month_no"),
            cents("revenue").alias("actual"),
            "forecast",
        )
    )
