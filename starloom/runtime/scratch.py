"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are reused, or whose lineage would grow unbounded in an iterative job, are written to Parquet and
read back. Unlike a cache, the files survive executor loss, allow column pruning downstream, and give the
optimizer accurate size statistics.

Each result gets a new, randomly named directory. These directories are the only data the library ever deletes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime.files import resolve_hadoop_path
from starloom.runtime.session import is_local

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_get_checkpoint_root(spark)}/starloom/{purpose}-{uuid.uuid4().hex}"


def _write_and_read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The files are deleted when the application exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    materialized = _write_and_read_back(spark, rows, path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def spooled(spark: SparkSession, rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and yield a copy read through ``spark``. The files are deleted when the context exits."""
    path = new_scratch_path(spark, purpose)
    materialized = _write_and_read_back(spark, rows, path)
    try:
        yield materialized
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
