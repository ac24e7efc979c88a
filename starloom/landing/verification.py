"""Row-level reconciliation of a copy against its source, to catch differences that control totals can miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import quoted, total
from starloom.landing.copy import copy_system
from starloom.operators.frames import create_literal_df, union_all, union_labelled
from starloom.runtime.concurrency import map_concurrently
from starloom.sources.documents import to_documents
from starloom.sources.extracts import Extracts
from starloom.sources.store import Snapshot
from starloom.sources.systems import SYSTEMS, Source, SourceSystem

# Rows are bucketed by hash, so each task shuffles one partial aggregate per bucket regardless of its row count.
NUM_HASH_BUCKETS = 1024


def _hash_rows(df: DataFrame, sign: int) -> DataFrame:
    """Compute a 64-bit hash of each row's JSON. Hashing the column values directly would skip nulls."""
    row_json = F.to_json(
        F.struct(*map(quoted, df.columns)),
        {"timestampNTZFormat": "yyyyMMddHHmmssSSSSSS"},
    )
    hashed_df = df.select(
        F.xxhash64(row_json).alias("fingerprint"), F.lit(sign).alias("sign")
    )
    return hashed_df.withColumn(
        "bucket", F.pmod("fingerprint", F.lit(NUM_HASH_BUCKETS))
    )


def _compare_bucket_hashes(hashes_df: DataFrame) -> DataFrame:
    """Return each table's source row count (``rows``) and the buckets with mismatched checksums (``differing``)."""
    sign = F.col("sign")
    checksum_diff = F.sum(F.col("fingerprint").cast("decimal(19,0)") * sign)
    return (
        hashes_df.groupBy("table_name", "bucket")
        .agg(
            F.count_if(sign > 0).alias("rows"),
            ((F.sum(sign) != 0) | (checksum_diff != 0)).alias("differs"),
        )
        .groupBy("table_name")
        .agg(
            total("rows").alias("rows"),
            F.collect_list(F.when(F.col("differs"), F.col("bucket"))).alias(
                "differing"
            ),
        )
    )


def reconcile_copy(
    source: Source, snapshot: Snapshot, keep_time_of_day: bool
) -> DataFrame:
    """Count the ``source_rows``, ``missing`` rows and ``unexpected`` documents of each collection.

    Duplicate rows must occur equally often on both sides. A modified row counts as both missing and unexpected.

    Eagerly hashes every row on both sides and compares per-bucket counts and checksums. Tables with a mismatch are
    scanned a second time to compare the individual row hashes in the mismatched buckets.
    """
    hashes_by_table = {}
    for name, actual_df in snapshot.read_all().items():
        expected_df = (
            to_documents(source[name], keep_time_of_day)
            if name in source
            else actual_df.limit(0)
        )
        hashes_by_table[name] = union_all(
            [_hash_rows(expected_df, 1), _hash_rows(actual_df, -1)]
        )
    summaries = _compare_bucket_hashes(
        union_labelled("table_name", hashes_by_table)
    ).collect()
    row_counts = {summary.table_name: summary.rows for summary in summaries}
    mismatched_buckets = {
        summary.table_name: summary.differing for summary in summaries
    }

    candidate_dfs = {
        name: df.where(df.bucket.isin(mismatched_buckets.get(name, [])))
        for name, df in hashes_by_table.items()
    }
    count_diffs_df = (
        union_labelled("table_name", candidate_dfs)
        .groupBy("table_name", "fingerprint")
        .agg(F.sum("sign").alias("shortfall"))
    )
    count_records = [
        {"table_name": name, "rows": row_counts.get(name, 0)}
        for name in hashes_by_table
    ]
    row_counts_df = create_literal_df(
        snapshot.spark, count_records, "table_name string, rows bigint"
    )
    shortfall = F.col("shortfall")
    return (
        union_all([count_diffs_df, row_counts_df])
        .groupBy("table_name")
        .agg(
            total("rows").alias("source_rows"),
            total(F.when(shortfall > 0, shortfall)).alias("missing"),
            total(F.when(shortfall < 0, -shortfall)).alias("unexpected"),
        )
    )


def source_copy_verification(
    spark: SparkSession, extracts_dir: str, target: str | None = None
) -> DataFrame:
    """Copy all three sources to document collections and reconcile each against its source table, row by row."""
    extracts = Extracts(spark, extracts_dir)

    def copy_and_reconcile(system: SourceSystem) -> DataFrame:
        snapshot = copy_system(extracts, system, target).store.snapshot()
        return reconcile_copy(
            extracts.source(system), snapshot, system.keeps_time_of_day
        )

    return union_labelled(
        "source_system",
        dict(
            zip(SYSTEMS, map_concurrently(spark, copy_and_reconcile, SYSTEMS.values()))
        ),
    )
