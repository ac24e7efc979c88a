import pytest
from pyspark.sql import functions as F

from starloom.llm import groups
from starloom.llm.groups import group_key, number_rows_within_groups, join_group_stats
from tests.support.compare import row_multiset


def test_group_key_distinguishes_null_position_and_empty_string(spark):
    df = spark.sql(
        "FROM VALUES ('a', NULL), (NULL, 'a'), ('a', ''), (NULL, NULL), ('a', NULL) AS t(lang, source)"
    )
    assert sorted(row_multiset(df.select(group_key("lang", "source"))).values()) == [
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("limit", [0, 10_000], ids=["salted", "broadcast"])
def test_join_spreads_skewed_group_across_partitions(spark, monkeypatch, limit):
    monkeypatch.setattr(groups, "MAX_BROADCAST_NUMBERS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(8000, numPartitions=8).selectExpr(
        "id % 2 * (id % 1000) AS group"
    )
    joined = join_group_stats(
        df, session.range(1000).selectExpr("id AS group", "-id AS figure")
    )
    partition_sizes = row_multiset(
        joined.where("figure = -group").select(F.spark_partition_id())
    )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 3000


@pytest.mark.parametrize("limit", [0, 10_000], ids=["joined", "broadcast"])
def test_row_numbers_are_contiguous_and_skewed_group_stays_distributed(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_NUMBERS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(8000, numPartitions=16).selectExpr(
        "id % 2 * (id % 100) AS group", "'own' AS number"
    )
    group_sizes = dict(df.groupBy("group").count().collect())

    numbered, counts = number_rows_within_groups(df, F.col("group"))
    assert dict(counts.collect()) == group_sizes
    expected = {
        (group, "own", number): 1
        for group, size in group_sizes.items()
        for number in range(size)
    }
    assert (
        row_multiset(numbered.selectExpr("row.group", "row.number AS own", "number"))
        == expected
    )
    assert max(row_multiset(numbered.select(F.spark_partition_id())).values()) < 3000
