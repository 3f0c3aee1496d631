"""Intermediate tables of one job, stored as Parquet in the shared folder.

A plan that several branches read is stored once and read back by column, with
filters pushed to the files. Stored tables survive lost executors. They are
removed when the job drops them, and at the latest when the Python process ends.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from procurelake.session import PARQUET_OPTIONS, run_folder

_roots: dict[str, SparkSession] = {}


def _delete(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _delete_all() -> None:
    for root, spark in _roots.items():
        if spark.sparkContext._jsc is not None and spark.sparkContext._jsc.sc().isStopped() is False:
            _delete(spark, root)


class Stages:
    """The stored intermediate tables of one run of one job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = run_folder(spark, f"stages/{purpose}")
        _roots[self.root] = spark
        self._count = 0
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        writer = df.write.options(**PARQUET_OPTIONS)
        writer = writer.partitionBy(*partition_by) if partition_by else writer
        writer.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables that this object stored and nothing reads any more."""
        for df in stored:
            _, path = self._paths.pop(id(df))
            _delete(self.spark, path)

    def drop_all(self) -> None:
        """Delete every table that this object stored."""
        self._paths.clear()
        _delete(self.spark, self.root)
