"""Stored tables: full, repeatable and atomic overwrites below one root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from procurelake.session import PARQUET_OPTIONS


class TableStore:
    """Parquet tables under ``root``, optionally published by name in a database.

    Every write stores a new version of the table in a folder of its own, and readers
    get the newest complete one. They therefore see the old rows until the new ones are
    complete, and a write that is stopped changes nothing. Old versions stay for those
    who still read them; delete them when no reader is left.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def _versions(self, name: str) -> list[tuple[str, bool]]:
        """Version folders of a table, newest first, and whether each one is complete."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.root}/{name}")
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        names = sorted((s.getPath().getName() for s in files.listStatus(folder)), reverse=True)
        # Spark adds this file when a write is complete.
        return [(n, files.exists(path(f"{self.root}/{name}/{n}/_SUCCESS"))) for n in names]

    def path(self, name: str) -> str | None:
        """The folder of the newest complete version, or None if there is none."""
        return next((f"{self.root}/{name}/{v}" for v, complete in self._versions(name) if complete), None)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        versions = self._versions(name)
        number = int(versions[0][0].split("-")[0]) + 1 if versions else 1
        path = f"{self.root}/{name}/{number:08d}-{uuid.uuid4().hex}"
        df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
        if self.database:
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
        return self.spark.read.parquet(path)

    def write_keeping_columns(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the rows of ``name`` but keep the columns the new rows lack.

        The stored columns come first, in their order, NULL where the new rows
        have no value; columns new to the table follow.
        """
        if self.exists(name):
            stored = self.schema(name)
            empty = self.spark.createDataFrame([], stored)
            merged = empty.unionByName(df, allowMissingColumns=True)
            extra = [c for c in df.columns if c not in stored.fieldNames()]
            df = merged.select(*stored.fieldNames(), *extra)
        return self.write(df, name)

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of table {name} below {self.root}")
        return self.spark.read.parquet(path)

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def exists(self, name: str) -> bool:
        return self.path(name) is not None
