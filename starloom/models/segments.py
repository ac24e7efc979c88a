"""RFM (recency, frequency, monetary) customer segmentation using weighted k-means on binned scores.

The first pass aggregates customers into a grid whose size is independent of the customer count. Centroids are fitted
to the grid cells, which makes restarts cheap. The second pass assigns each customer to the nearest centroid.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import start_of_day
from starloom.functions.money import cents
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.systems import Source
from starloom.sources.views import deduplicate_payments

AS_OF_DATE = date(2025, 1, 1)
NUM_SEGMENTS = 5
KMEANS_RESTARTS = 8

# Each axis has CELLS bins within REACH standard deviations of the mean, plus an overflow bin at each end.
CELLS, REACH = 40, 4

_RFM_SCORE_COLUMNS = ["recency_score", "frequency_score", "monetary_score"]


def compute_customer_rfm(source: Source, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per known customer with payments before ``as_of``."""
    payments = source["payment"].where(F.col("payment_date") < start_of_day(as_of))
    return (
        deduplicate_payments(
            payments, "customer_id", F.to_date("payment_date").alias("day"), "amount"
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
            F.count("*").alias("frequency"),
            cents(F.sum("amount")).alias("monetary"),
        )
        .join(source["customer"].selectExpr("id AS customer_id"), "customer_id")
    )


def _with_rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed RFM metric, or 0 if the metric is constant."""
    log_metrics = [
        F.log1p(F.greatest(metric, F.lit(0)))
        for metric in ("recency_days", "frequency", "monetary")
    ]
    moments = rfm_df.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_metrics)
    ).first()
    scores = [
        (value - mean) / stddev if stddev and stddev > 1e-9 else F.lit(0.0)
        for value, (mean, stddev) in zip(log_metrics, moments)
    ]
    return rfm_df.withColumns(dict(zip(_RFM_SCORE_COLUMNS, scores)))


def _bin_scores(scored_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean scores and customer count of each non-empty grid cell (at most (CELLS + 2)**3 cells)."""
    cell = F.array(
        *(
            F.width_bucket(name, F.lit(-REACH), F.lit(REACH), CELLS)
            for name in _RFM_SCORE_COLUMNS
        )
    )
    cells = sorted(
        scored_df.groupBy(cell)
        .agg(F.array(*map(F.avg, _RFM_SCORE_COLUMNS)), F.count("*"))
        .collect()
    )
    return np.array([point for _, point, _ in cells]), np.array(
        [size for _, _, size in cells], dtype=float
    )


def fit_weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means runs with k-means++ initialization."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * sq_distances(centroids).min(axis=1)
        for _ in range(100):
            membership = weights[:, None] * (
                sq_distances(centroids).argmin(axis=1)[:, None] == np.arange(k)
            )
            sizes = membership.sum(axis=0)[:, None]
            previous = centroids
            centroids = np.divide(
                membership.T @ points, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.allclose(previous, centroids, atol=1e-3):
                break
        return centroids

    return min(
        (fit_once() for _ in range(KMEANS_RESTARTS)),
        key=lambda centroids: weights @ sq_distances(centroids).min(axis=1),
    )


def with_segments(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment`` to the output of :func:`compute_customer_rfm`, numbered by descending monetary score."""
    scored_df = _with_rfm_scores(rfm_df)
    centroids = sorted(
        fit_weighted_kmeans(*_bin_scores(scored_df), num_segments).tolist(),
        key=lambda centroid: -centroid[-1],
    )
    distances = [
        sum(
            (F.col(name) - coord) ** 2
            for name, coord in zip(_RFM_SCORE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    nearest = F.array_position("distances", F.array_min("distances")).cast("int")
    distances_df = scored_df.withColumn(
        "distances", F.array(*distances).cast("array<double>")
    )
    return distances_df.select(*rfm_df.columns, nearest.alias("segment"))


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Cluster paying rental customers into five segments by recency, frequency and monetary value."""
    return with_segments(
        materialize(
            compute_customer_rfm(Extracts(spark, folder).rental, as_of),
            "customer-activity",
        )
    )
