"""Tests for skewed joins, where one key holds a third of the rows and neither side is small enough to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from starloom.operators.lookups import lookup
from starloom.operators.skew import HotKeyProfile, find_hot_keys, salted_join
from starloom.quality.registry import VALIDATION_RULES
from starloom.quality.runner import run_rules
from starloom.runtime.session import apply_defaults
from starloom.sources.queries import querying
from tests.support.awkward import edge_case_tables
from tests.support.compare import row_multiset
from tests.support.extracts import order_line, payment, period, write_extracts
from tests.support.work import rows_handled


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return apply_defaults(session)


@pytest.fixture(scope="module")
def full_of_copies(spark, tmp_path_factory) -> str:
    tables = edge_case_tables(seed=5)
    tables["order_detail"] += [
        order_line(tables["order_header"][-1]["order_id"], 1, loaded_at="2024-08-01")
    ] * 150
    tables["payment"] += [payment(1000, "2.50", rental_id=1, customer_id=404)] * 100
    tables["employee_period"] += [period("salary", 1, "2020-01-01", "2019-01-01")] * 100
    return write_extracts(tmp_path_factory.mktemp("copies"), **tables)


def _rows_per_task(df) -> list[int]:
    return list(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.mark.parametrize(
    ("how", "hot_key"), [("left", None), ("left", 0), ("inner", 0), ("left_semi", 0)]
)
def test_skewed_partition_is_split_when_lookup_side_is_grouped_by_join_key(
    session, how, hot_key
):
    # Scale the AQE size thresholds down to match the test data.
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")

    num_rows = 120_000
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = session.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.sha1(F.bin("id")).alias("payload")
    )
    dim_df = (
        session.range(num_rows)
        .groupBy((num_rows - 1 - F.col("id")).alias("key"))
        .count()
    )

    rows_per_task = _rows_per_task(lookup(df, dim_df, "key", how))
    assert sum(rows_per_task) == num_rows and max(rows_per_task) < num_rows / 5


@pytest.mark.parametrize("hot_key", [None, 0])
def test_salting_distributes_duplicate_rows_despite_small_shuffle_size(
    session, hot_key
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_rows = 120_000
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = session.range(num_rows, numPartitions=8).select(key.alias("key"))
    dim_df = session.range(num_rows).toDF("key")

    assert max(_rows_per_task(lookup(df, dim_df, "key"))) > num_rows / 3
    salted_counts = _rows_per_task(lookup(df, dim_df, "key", origin=df))
    assert sum(salted_counts) == num_rows and max(salted_counts) < num_rows / 4


def test_stored_rule_splits_skewed_join_partition(session):
    num_rows = 1_200_000
    product_id = F.when(F.hash("id") % 3 == 0, 0).otherwise(
        F.pmod(F.xxhash64("id"), 30_000)
    )
    tables = {
        "order_detail": session.range(num_rows, numPartitions=16).select(
            product_id.alias("product_id")
        ),
        "order_master": session.range(30_000).withColumn(
            "collection", F.lit("product")
        ),
    }
    max_task_rows_sql = """
        SELECT max(joined) FROM (SELECT count(*) AS joined FROM (
            SELECT spark_partition_id() AS task, m.id
            FROM order_detail d LEFT JOIN order_master m ON m.collection = 'product' AND m.id = d.product_id
        ) GROUP BY task)"""
    registry = session.createDataFrame(
        [{"id": 1, "rule_logic": max_task_rows_sql}], VALIDATION_RULES.schema
    )
    with querying(session, tables) as query:
        assert query(max_task_rows_sql).first()[0] > num_rows / 3
    assert 0 < run_rules(registry, tables)[0].records_failed < num_rows / 3


@pytest.mark.parametrize(
    ("key", "hot"),
    [
        ("id", set()),
        ("7", {7}),
        ("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END", {None, -1}),
    ],
)
def test_hot_keys_are_detected_by_sampling(session, key, hot):
    assert (
        set(
            find_hot_keys(
                session.range(500_000).select(F.expr(key).alias("key")), "key"
            )
        )
        == hot
    )


def test_hot_key_profile_covers_multiple_columns_in_one_scan(session, tmp_path):
    key_exprs = [
        "IF(id % 3 = 0, 7, id) AS product",
        "IF(id % 2 = 0, NULL, string(id)) AS code",
        "id AS line",
    ]
    session.range(90_000).selectExpr(*key_exprs).write.parquet(str(tmp_path / "lines"))
    profile = HotKeyProfile(
        session.read.parquet(str(tmp_path / "lines")), "product", "code", "line"
    )
    with rows_handled(session) as metrics:
        for key in profile.rows.columns:
            lookup(
                profile.rows, profile.rows.select(key).distinct(), key, origin=profile
            )
    assert metrics["read"] == 90_000
    assert profile.hot == {"product": [7], "code": [None], "line": []}
    assert HotKeyProfile(profile.rows.where("line < 0"), "product", "code").hot == {
        "product": [],
        "code": [],
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, how):
    df = session.range(40, numPartitions=5).selectExpr("nullif(id % 5, 0) AS key", "id")
    dim_df = session.sql(
        "FROM VALUES (1L, 'a'), (1L, 'b'), (2L, 'c'), (9L, 'd'), (NULL, 'e') AS t(key, name)"
    )
    assert row_multiset(
        salted_join(df, dim_df, "key", how, hot=[None, 1, 3, 9])
    ) == row_multiset(df.join(dim_df, "key", how))
