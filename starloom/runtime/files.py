"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can write to."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class FileStore:
    """Read and create files under ``root``. All names are relative to that directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._system, self._root = resolve_hadoop_path(spark, self.root)

    def _path(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_number(self, template: str) -> int:
        """Return the highest sequence number among files named by ``template``, or 0 if there are none.

        Numbers must be contiguous from 1. Uses exponential and then binary search to avoid listing a large directory.
        """
        low, high = 0, 1
        while self.exists(template.format(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.exists(template.format(mid)) else (low, mid)
        return low

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.unfinished")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"cannot create {self.root}/{name}")
