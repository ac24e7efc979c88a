"""Per-group robust Mahalanobis distances from minimum covariance determinant (MCD) estimates, in pure Spark SQL.

Based on Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999).
Starting from the medians, each concentration step recomputes the mean and covariance from the rows closest to the
previous estimate, reducing the determinant until it converges.

All groups are fitted together, on all their rows. Each step is one aggregation: moments are summed by group and
narrow distance bin, then accumulated in order of distance. No group's rows are sorted or collected in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.groups import group_key, join_group_stats
from starloom.runtime.scratch import materialize

MAX_STEPS = 20
_LOG_DET_TOLERANCE = 0.02
_SHELLS_PER_DOUBLING = 16
_NORMAL_IQR = 1.349

# Group size at which the variance floors are doubled, since small samples give unreliable variance estimates.
_SMALL_GROUP_ROWS = 20


@dataclass(frozen=True)
class Feature:
    """A finite ``value`` per row, with a ``floor`` on its standard deviation to handle near-constant features."""

    value: Column
    floor: float


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at a positive value, using the incomplete gamma series."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the lower-triangle indices of a square matrix in column-major order."""
    return [
        (row, column) for column, row in combinations_with_replacement(range(size), 2)
    ]


def _compute_cholesky_factors(moments: DataFrame, num_features: int) -> DataFrame:
    """Materialize each group's means ``m`` and the Cholesky factor ``l`` of covariance ``c`` plus variance floors."""
    factor_exprs = []
    for i, j in _lower_triangle_indices(num_features):
        residual = " - ".join(
            [f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
        )
        value = (
            f"sqrt({residual} + 1 + {_SMALL_GROUP_ROWS} / n)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        factor_exprs.append(f"{value} AS l{i}_{j}")
    log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in range(num_features))
    means = (f"m{i}" for i in range(num_features))
    return materialize(
        moments.selectExpr(
            "group", *means, *factor_exprs, f"{log_determinant} AS log_det"
        ),
        "scatter",
    )


def _compute_initial_moments(points: DataFrame, num_features: int) -> DataFrame:
    """Estimate moments from medians and IQRs. Values are rounded to a tenth of their floor to limit cardinality."""
    quartiles = (
        F.expr(f"percentile(rint(10 * x{i}) / 10, array(0.25, 0.5, 0.75)) AS q{i}")
        for i in range(num_features)
    )
    variance = "pow((q{0}[2] - q{0}[0]) / {1}D, 2)"
    return (
        points.groupBy("group")
        .agg(F.count("*").alias("n"), *quartiles)
        .selectExpr(
            "group",
            "n",
            *(f"q{i}[1] AS m{i}" for i in range(num_features)),
            *(
                f"{variance.format(i, _NORMAL_IQR) if i == j else 0} AS c{i}_{j}"
                for i, j in _lower_triangle_indices(num_features)
            ),
        )
    )


def _with_squared_distance(
    points: DataFrame, estimates: DataFrame, num_features: int
) -> DataFrame:
    """Join the group estimates and add each point's ``squared`` Mahalanobis distance, using forward substitution."""
    whitened: list[str] = []
    for i in range(num_features):
        correction = "".join(f" - l{i}_{k} * {term}" for k, term in enumerate(whitened))
        whitened.append(f"((x{i} - m{i}{correction}) / l{i}_{i})")
    squared_distance = " + ".join(f"pow({term}, 2)" for term in whitened)
    return join_group_stats(points, estimates).withColumn(
        "squared", F.expr(squared_distance)
    )


def _compute_trimmed_moments(
    points: DataFrame, num_features: int, support: float
) -> DataFrame:
    """Compute moments over the closest ``support`` fraction of each group, with a Gaussian consistency correction."""
    moment_terms = {f"s{i}": f"x{i}" for i in range(num_features)} | {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(num_features)
    }
    bins = points.groupBy(
        "group",
        F.floor(_SHELLS_PER_DOUBLING * F.log2(F.col("squared") + 0.01)).alias("shell"),
    )
    bins = bins.agg(
        F.count("*").alias("k"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moment_terms.items()),
    )

    group_window = Window.partitionBy("group")
    remaining_rows = (
        F.ceil(support * F.sum("k").over(group_window))
        - F.sum("k").over(group_window.orderBy("shell"))
        + F.col("k")
    )
    bin_weight = F.least(
        F.greatest(remaining_rows / F.col("k"), F.lit(0.0)), F.lit(1.0)
    )
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, num_features), num_features + 2
    )
    return (
        bins.withColumn("part", bin_weight)
        .groupBy("group")
        .agg(
            F.sum("k").alias("n"),
            *(
                F.expr(f"sum(part * {name}) / sum(part * k) AS {name}")
                for name in moment_terms
            ),
        )
        .selectExpr(
            "group",
            "n",
            *(f"s{i} AS m{i}" for i in range(num_features)),
            *(
                f"{consistency_factor}D * (s{i}_{j} - s{i} * s{j}) AS c{i}_{j}"
                for i, j in _lower_triangle_indices(num_features)
            ),
        )
    )


def _has_converged(previous: DataFrame, current: DataFrame) -> bool:
    joined = current.join(previous.selectExpr("group", "log_det AS earlier"), "group")
    return joined.where(
        F.abs(F.col("log_det") - F.col("earlier")) > _LOG_DET_TOLERANCE
    ).isEmpty()


def with_robust_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[Feature],
    fit_on: Column,
    support: float = 0.75,
) -> DataFrame:
    """Add each row's robust Mahalanobis ``distance`` within its group, or null if the group has no rows to fit on.

    Estimates are fitted on rows matching ``fit_on`` and tolerate an outlier fraction of up to 1 - ``support``.
    Null is a valid group key. The input is scanned once per iteration, so materialize it first if it is expensive.
    """
    num_features = len(features)
    scaled_features = (
        (feature.value / feature.floor).alias(f"x{i}")
        for i, feature in enumerate(features)
    )
    points = df.select(
        F.struct("*").alias("row"),
        group_key(*group_cols),
        fit_on.alias("fit"),
        *scaled_features,
    )
    fit_points = points.where("fit")
    estimates = _compute_cholesky_factors(
        _compute_initial_moments(fit_points, num_features), num_features
    )
    for _ in range(MAX_STEPS):
        previous = estimates
        estimates = _compute_cholesky_factors(
            _compute_trimmed_moments(
                _with_squared_distance(fit_points, previous, num_features),
                num_features,
                support,
            ),
            num_features,
        )
        if _has_converged(previous, estimates):
            break
    row_with_distance = F.col("row").withField("distance", F.sqrt("squared"))
    return (
        _with_squared_distance(points, estimates, num_features)
        .select(row_with_distance.alias("row"))
        .select("row.*")
    )
