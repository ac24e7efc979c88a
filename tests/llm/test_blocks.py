import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm.blocks import MAX_BUCKETS_PER_TASK, HashEntries, BucketShuffle
from starloom.runtime.session import get_shuffle_partitions


def test_more_buckets_increase_task_count_not_task_size(spark):
    num_tasks = 3 * get_shuffle_partitions(spark)
    buckets = np.arange(num_tasks * MAX_BUCKETS_PER_TASK)
    shuffle = BucketShuffle(len(buckets))
    sent = spark.createDataFrame(
        pa.table(shuffle.send(HashEntries(buckets, buckets, buckets)))
    )

    received = shuffle.receive(sent.union(sent)).applyInArrow(
        lambda table: pa.table({"n": [len(table)]}), "n long"
    )
    buckets_per_task = (
        received.groupBy(F.spark_partition_id(), "n").count().select("n", "count")
    )
    assert buckets_per_task.collect() == [(2, MAX_BUCKETS_PER_TASK)] * num_tasks
