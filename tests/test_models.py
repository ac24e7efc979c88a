"""Evaluate each model on held-out data against a naive baseline."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.crosscheck import with_shared_views
from starloom.functions.dates import to_month_index
from starloom.models.forecast import (
    aggregate_monthly_category_revenue,
    category_revenue_forecast,
    forecast,
)
from starloom.models.rental_length import build_rental_features, rental_length_model
from starloom.models.segments import customer_segments, with_segments
from starloom.operators.frames import union_all
from starloom.runtime.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.views import get_categorized_products, get_dated_orders
from tests.support.awkward import edge_case_tables
from tests.support.compare import row_multiset, diff_against_duckdb, collect_rows
from tests.support.extracts import header, order_line, member

JULY_2024 = to_month_index(2024, 7)
HISTORY_SCHEMA = "category_id int, month_no int, revenue double"


@pytest.mark.parametrize(("size", "allowed_share"), [("sf0.01", 1), ("sf0.1", 0.12)])
def test_forecast_outperforms_trailing_year_mean(spark, samples, size, allowed_share):
    folder = str(samples / size)
    history_df = aggregate_monthly_category_revenue(Extracts(spark, folder).orders)
    trailing_year_df = history_df.where(
        F.col("month_no").between(JULY_2024 - 12, JULY_2024 - 1)
    )
    means = dict(
        trailing_year_df.groupBy("category_id").agg(F.sum("revenue") / 12).collect()
    )

    rows = category_revenue_forecast(spark, folder).collect()
    assert {(row.year, row.month) for row in rows} == {
        (2024, month) for month in range(7, 13)
    }
    error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert error < sum(abs(means[row.category_id] - row.actual) for row in rows)
    assert error <= allowed_share * float(sum(row.actual for row in rows))


def test_forecast_recovers_noiseless_trend_and_seasonality(spark):
    def revenue(category: int, month: int) -> float:
        return (
            category
            * (1000.0 + 10 * (month - JULY_2024))
            * (1.5 if month % 12 == 11 else 1.0)
        )

    months = range(JULY_2024 - 42, JULY_2024)
    history = [
        (category, month, revenue(category, month))
        for category in (1, 2)
        for month in months
    ]
    history.append((1, to_month_index(1900, 1), 5.0))
    history_df = spark.createDataFrame(history, HISTORY_SCHEMA)
    rows = collect_rows(forecast(history_df, JULY_2024, 6))
    assert len(rows) == 12
    assert all(
        predicted == pytest.approx(revenue(category, month), rel=0.001)
        for category, month, predicted in rows
    )


@pytest.mark.parametrize(
    ("added_share", "price"), [(0.5, "0.01"), (1, "0.01"), (1, "80.00")]
)
def test_forecast_is_robust_to_outlier_order(spark, samples, added_share, price):
    orders = Extracts(spark, str(samples / "sf0.1")).orders
    lines_df = orders["order_detail"]
    (order_id,) = (
        get_dated_orders(orders["order_header"])
        .where("year = 2021 AND month = 3")
        .agg(F.min("order_id"))
        .first()
    )
    (product_id,) = get_categorized_products(orders).agg(F.min("product_id")).first()
    outlier_df = spark.range(int(added_share * lines_df.count())).selectExpr(
        f"{order_id} AS order_id",
        f"{product_id} AS product_id",
        f"{price} AS unit_price",
        "1 AS quantity",
        "0.0 AS discount",
    )
    monthly_df = materialize(
        aggregate_monthly_category_revenue(
            {**orders, "order_detail": union_all([lines_df, outlier_df])}
        ),
        "months",
    )
    forecast_df = forecast(
        monthly_df.where(F.col("month_no") < JULY_2024), JULY_2024, 6
    )
    comparison_df = forecast_df.join(monthly_df, ["category_id", "month_no"])
    assert (
        comparison_df.selectExpr("sum(abs(forecast - revenue)) / sum(revenue)").first()[
            0
        ]
        <= 0.12
    )


def test_forecast_outperforms_mean_baseline_on_short_trending_history(spark):
    def revenue(month: int) -> float:
        return 1000.0 + 30 * (month - JULY_2024) + 15 * (-1) ** month

    history = [(1, month, revenue(month)) for month in range(JULY_2024 - 14, JULY_2024)]
    rows = collect_rows(
        forecast(spark.createDataFrame(history, HISTORY_SCHEMA), JULY_2024, 6)
    )
    mean = np.mean([past_revenue for _, _, past_revenue in history[-12:]])
    error = sum(abs(predicted - revenue(month)) for _, month, predicted in rows)
    assert error < 0.2 * sum(abs(mean - revenue(month)) for _, month, _ in rows)


def test_future_sales_do_not_leak_into_forecast(spark, extracts):
    def run_forecast(future_quantity: int):
        folder = extracts(
            reference_list=[
                member("product_category", 1),
                member("product_category", 2),
            ],
            order_master=[
                member("product", 1, category_id=1),
                member("product", 2, category_id=2),
            ],
            order_header=[header(1, 1, "2024-06-30 23:59"), header(2, 2, "2024-07-01")],
            order_detail=[
                order_line(1, 1),
                order_line(2, 1, quantity=future_quantity),
                order_line(2, 2),
            ],
        )
        return row_multiset(
            category_revenue_forecast(spark, folder), "category_id", "forecast"
        )

    assert run_forecast(1) == run_forecast(1000) == {(1, 10.0): 6}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_rental_length_model_outperforms_mean_baseline(spark, samples, size):
    folder = str(samples / size)
    train_df = build_rental_features(Extracts(spark, folder).rental).where(
        "year(return_date) < 2024"
    )
    (mean,) = train_df.agg(F.avg("actual_days")).first()
    mae_exprs = (
        F.avg(F.abs(F.col("actual_days") - prediction))
        for prediction in (F.col("predicted_days"), mean)
    )
    model_mae, baseline_mae = rental_length_model(spark, folder).agg(*mae_exprs).first()
    assert model_mae <= 0.8 * baseline_mae


def test_future_returns_do_not_leak_into_rental_length_predictions(spark, extracts):
    tables = edge_case_tables(seed=2)
    predictions = row_multiset(
        rental_length_model(spark, extracts(**tables)), "rental_id", "predicted_days"
    )
    assert len(predictions) == sum(
        (row["rental_date"] or datetime.min).year >= 2024 for row in tables["rental"]
    )

    for row in tables["rental"]:
        if row["return_date"] and row["return_date"].year >= 2024:
            row["return_date"] = None
    assert (
        row_multiset(
            rental_length_model(spark, extracts(**tables)),
            "rental_id",
            "predicted_days",
        )
        == predictions
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, samples, size):
    rows = np.array(
        collect_rows(customer_segments(spark, str(samples / size)).drop("customer_id")),
        dtype=float,
    )
    features, segments = np.log1p(rows[:, :3].clip(min=0)), rows[:, 3]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {1, 2, 3, 4, 5}
    clusters = [features[segments == segment] for segment in range(1, 6)]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.35 * (features**2).sum()
    )


# Reference SQL for each model's non-prediction output columns.
FIXED_COLUMNS = {
    category_revenue_forecast: """
        SELECT category_id, 2024 AS year, later AS month,
               coalesce(sum(net) FILTER (l.year = 2024 AND l.month = later), 0)::DECIMAL(18, 2) AS actual
        FROM product_lines l, range(7, 13) months (later)
        WHERE category_id IS NOT NULL
        GROUP BY category_id, later HAVING min(order_date) < '2024-07-01'""",
    rental_length_model: """
        SELECT rental_id, CASE WHEN return_date >= rental_date
                               THEN (epoch_us(return_date) - epoch_us(rental_date)) / 86400e6 END AS actual_days
        FROM rental WHERE rental_date >= '2024-01-01'""",
    customer_segments: """
        SELECT customer_id, DATE '2025-01-01' - max(payment_date)::DATE AS recency_days, count(*) AS frequency,
               coalesce(sum(amount), 0) AS monetary
        FROM single_payments
        WHERE payment_date < '2025-01-01' AND customer_id IN (SELECT id FROM shop_customers)
        GROUP BY customer_id""",
}


@pytest.mark.parametrize("model", FIXED_COLUMNS)
def test_non_prediction_columns_match_duckdb(spark, awkward, model):
    assert (
        diff_against_duckdb(
            model(spark, awkward), awkward, with_shared_views(FIXED_COLUMNS[model])
        )
        == {}
    )


def test_identical_customers_share_segment_and_top_spenders_rank_first(spark):
    rfm_rows = [(3, 1, 500), (3, 1, 500), (3, 1, 0), (3, 1, -20)]
    segments_df = with_segments(
        spark.createDataFrame(rfm_rows, "recency_days int, frequency int, monetary int")
    )
    assert row_multiset(segments_df, "monetary", "segment") == {
        (500, 1): 2,
        (0, 2): 1,
        (-20, 2): 1,
    }


@pytest.mark.parametrize(
    "model", [category_revenue_forecast, rental_length_model, customer_segments]
)
def test_models_return_valid_predictions_on_edge_cases_and_no_rows_on_empty_input(
    spark, awkward, empty, model
):
    predictions = [row[-1] for row in model(spark, awkward).collect()]
    assert predictions and all(
        math.isfinite(prediction) and prediction >= 0 for prediction in predictions
    )
    assert model(spark, empty).collect() == []
