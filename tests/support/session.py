"""SparkSession setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from starloom.runtime.session import get_or_create_session


def local_session(base_dir: Path) -> SparkSession:
    """Return a local session that writes to ``base_dir``. Its time zone observes DST, which must not affect results."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test plans run once over a few rows, so full JIT optimization costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    return get_or_create_session("tests", spark_conf)
