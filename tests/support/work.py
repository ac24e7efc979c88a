"""Measure Spark I/O for a block of code using task metrics from the in-memory status store."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession


def _stages(spark: SparkSession) -> list:
    """Return the stages retained in the status store, latest first."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)


@contextmanager
def rows_handled(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read``, ``shuffled`` and ``written`` in the block. The counter is populated on exit."""
    row_counts = Counter()
    last_stage_id = next((stage.stageId() for stage in _stages(spark)), -1)
    yield row_counts
    for stage in _stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        row_counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


def bytes_to_driver(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return its total task result size in bytes, including rows collected for broadcast."""
    last_stage_id = next((stage.stageId() for stage in _stages(spark)), -1)
    action()
    return sum(
        stage.resultSize()
        for stage in takewhile(
            lambda stage: stage.stageId() > last_stage_id, _stages(spark)
        )
    )
