"""Tables to which every micro-batch of a stream adds its own part.

A batch writes below its ``batch_id``. If it is repeated after a restart, it replaces its
own rows and reads only those of earlier batches, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


class BatchTables:
    """The tables below ``folder``, one partition for each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def put(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Store ``df`` as the whole output of one batch."""
        writer = df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy(BATCH)
        writer.option("partitionOverwriteMode", "dynamic").parquet(f"{self.folder}/{name}")

    def earlier(self, like: DataFrame, name: str, batch_id: int) -> DataFrame:
        """What batches before this one stored, with the columns of ``like``."""
        if batch_id == 0:
            return like.limit(0)
        schema = like.withColumn(BATCH, F.lit(0).cast("long")).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").where(F.col(BATCH) < batch_id).drop(BATCH)
