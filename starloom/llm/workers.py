"""Run NumPy code over Arrow batches on the executors, in size-limited chunks to bound worker memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.runtime.files import resolve_hadoop_path
from starloom.runtime.scratch import new_scratch_path
from starloom.runtime.session import apply_defaults

# Intermediate arrays use tens of times as much memory as the input text.
MAX_CHUNK_BYTES = 2**21
MAX_CHUNK_ROWS = 2048

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23
_PACKAGE_DIR = Path(__file__).parents[1]


@cache
def prepare(spark: SparkSession) -> SparkSession:
    """Apply defaults to unset configs and ship this package to the executors, unless it was loaded from an archive."""
    apply_defaults(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if _PACKAGE_DIR.is_dir():
        spark.sparkContext.addPyFile(_distribute_package_archive(spark))
    return spark


def _distribute_package_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    archive_path = f"{new_scratch_path(spark, 'library')}.zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, archive_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    return archive_path


def clean_text(text: Column | str = "text") -> Column:
    """Sanitize text for the workers: null becomes an empty string and invalid UTF-8 the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES, max_rows: int = MAX_CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices for consecutive chunks of whole texts. A chunk exceeds ``max_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    effective_sizes = np.maximum(sizes, max_bytes // max_rows)
    starts = np.flatnonzero(
        np.diff((np.cumsum(effective_sizes) - effective_sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = MAX_CHUNK_BYTES,
    max_rows: int = MAX_CHUNK_ROWS,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps a chunk of texts and any additional columns to one array."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0], max_bytes, max_rows)
        results = pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )
        # Arrow's pool would otherwise retain freed memory, leaving it unavailable to NumPy and the worker's next task.
        pa.default_memory_pool().release_unused()
        return results

    udf = F.arrow_udf(process_batch, return_type)
    return lambda text, *extra_columns: udf(clean_text(text), *extra_columns)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = MAX_CHUNK_BYTES,
    max_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Split ``df`` into chunks by ``text`` size and apply ``func`` to each with ``mapInArrow``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], max_bytes, max_rows):
                yield func(batch[chunk])

    return df.withColumn("text", clean_text()).mapInArrow(process_partition, schema)
