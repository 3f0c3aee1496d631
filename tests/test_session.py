"""The session settings that the jobs rely on."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurelake.session import configure
from procurelake.sources.staging import Stages


def test_no_task_gets_a_large_part_of_a_shuffle(spark):
    configure(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        # About 300 MB are shuffled, as hashes don't compress.
        rows = spark.range(0, 12_000_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b"))
        counts = rows.groupBy("a", "b").count().groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counts > 2 * spark.sparkContext.defaultParallelism


def test_few_shuffle_partitions_are_cut_further(spark):
    configure(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        rows = spark.range(0, 2_000_000).groupBy(F.xxhash64("id")).count()
        tasks = rows.groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks > 2


def test_no_task_reads_a_large_part_of_a_stored_table(spark):
    configure(spark)
    # About 100 MB in a single file, as hashes don't compress.
    rows = spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b"))
    stages = Stages(spark, "test")
    stored = stages.store(rows)
    largest = stored.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert stored.count() == 6_000_000
    stages.drop_all()
    assert largest < 3_000_000
