"""Intermediate tables of one operator run.

They live in the shared folder of the session, so a lost executor costs no
more than the tasks it ran, and each is dropped as soon as nothing reads it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from outlay.sources.workspace import new_workspace


class Scratch:
    """Writes tables below a fresh folder and reads them back with a short lineage."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._root = new_workspace(spark, label)
        self._count = 0
        # The frames are kept, so that no later one gets the same id.
        self._stored: dict[int, tuple[DataFrame, str]] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        path = f"{self._root}/{self._count}"
        self._count += 1
        frame.write.parquet(path)
        stored = self._spark.read.schema(frame.schema).parquet(path)
        self._stored[id(stored)] = stored, path
        return stored

    def drop(self, *frames: DataFrame) -> None:
        """Delete tables that :meth:`store` of this object wrote and returned."""
        self._delete([id(frame) for frame in frames])

    def drop_all_but(self, *frames: DataFrame) -> None:
        """Delete all tables that this object wrote, except ``frames``."""
        self._delete(self._stored.keys() - {id(frame) for frame in frames})

    def _delete(self, stored: Iterable[int]) -> None:
        jvm = self._spark._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for key in stored:
            path = jvm.org.apache.hadoop.fs.Path(self._stored.pop(key)[1])
            path.getFileSystem(conf).delete(path, True)
