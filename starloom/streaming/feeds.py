"""Read incoming files as streams and apply each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.incremental.deliveries import claim_delivery
from starloom.runtime.scratch import spooled
from starloom.runtime.session import apply_defaults
from starloom.sources.store import Transaction, TableStore
from starloom.sources.systems import FILE_TABLES

# Callback that writes one micro-batch's changes within a transaction.
ApplyBatch = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files, with one subdirectory per table.

    ``every`` is the trigger interval, such as '1 minute'. If unset, a job processes the available files and stops.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    every: str | None = None

    def stream(self, table_name: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame with the declared schema."""
        reader = apply_defaults(self.spark).readStream.schema(
            FILE_TABLES[table_name].ddl
        )
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(f"{self.folder}/{table_name}")

    def maintain(
        self,
        store: TableStore,
        job_name: str,
        stream_df: DataFrame,
        apply_batch: ApplyBatch,
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``apply_batch`` on each micro-batch of ``stream_df`` and commits its writes.

        Checkpoints are saved in the store, which must not be shared with another job. On restart, Spark replays the
        last batch unless it was checkpointed as complete; batch ids committed with the tables show if it was applied.

        A ``stateful`` query's batch is materialized first, even if it was already applied, because Spark saves state
        only when the whole batch is computed. It is read back with the store's session, since the query's session
        disables adaptive query execution and therefore skew join handling.
        """
        store.reserve_for(f"stream of {job_name}")

        def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            batch_context = (
                spooled(store.spark, batch_df, "batch")
                if stateful
                else nullcontext(batch_df)
            )
            with batch_context as input_df, store.draft() as txn:
                if claim_delivery(txn, job_name, batch_id):
                    apply_batch(txn, input_df)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            apply_batch_once
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{store.root}/_progress/{job_name}")
            .trigger(**trigger)
            .start()
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch in which it first arrives.

    Unlike ``dropDuplicates``, this uses an aggregation, so heavily duplicated rows are combined before the shuffle.
    In a stream, ``current_timestamp`` is the batch timestamp, which Spark logs and reuses on replay.
    There is no watermark because duplicates can arrive arbitrarily late, so the state retains every distinct row.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
