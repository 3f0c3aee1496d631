"""Competition ranking (``rank()``) without a single-partition window.

``rank() OVER (ORDER BY score DESC)`` with no partition moves every row into one
task. The rank of a score is simply 1 plus the number of rows with a strictly
better score in the same group, so it is computed from the distinct
(group, score) values and their multiplicities:

1. store the rows, so the plan that produced them runs once, and aggregate them to
   distinct (group, score, count); partial aggregation absorbs tied and hot values;
2. cut the score range into buckets at approximate quantiles, take prefix sums
   inside each (group, bucket), and add the totals of the better buckets;
3. attach the rank back to the rows with an equi-join on (group, score).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.operators.grouping import null_safe_join
from procurelake.sources.staging import Stages


def _prefix_sum(value: str, partition: list, order: list[Column]) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(w), F.lit(0))


def total_above(
    df: DataFrame, value: str, weight: Column, by: list[str] | tuple = (), buckets: int | None = None
) -> DataFrame:
    """One row per distinct (``by``, ``value``) with the weight of its rows and of those above.

    ``weight`` is an aggregate, such as a row count or a sum. ``own`` is its value over the
    rows with this ``value``, ``above`` its total over rows of the group with a strictly
    higher one. NULL values stand below all others. Read ``df`` from a stored table: it
    is scanned more than once.
    """
    keys = list(by)
    spark = df.sparkSession
    counts = Stages(spark, "ranking").store(df.groupBy(*keys, value).agg(weight.alias("own")))
    n = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = counts.approxQuantile(value, [i / n for i in range(1, n)], 0.001)
    bounds = F.array(*(F.lit(float(b)) for b in sorted({v for v in found if v is not None}))).cast("array<double>")
    bucket = F.size(F.filter(bounds, lambda b: b < F.col(value)))
    staged = counts.withColumn("_b", F.when(F.col(value).isNull(), F.lit(-1)).otherwise(bucket))
    local = staged.withColumn("_before", _prefix_sum("own", keys + ["_b"], [F.col(value).desc_nulls_last()]))
    totals = staged.groupBy(*keys, "_b").agg(F.sum("own").alias("_t"))
    offsets = totals.withColumn("_off", _prefix_sum("_t", keys, [F.col("_b").desc()])).drop("_t")
    joined = null_safe_join(local, offsets, keys + ["_b"], "inner")
    return joined.select(*keys, value, "own", (F.col("_before") + F.col("_off")).alias("above"))


def rank_desc(
    df: DataFrame,
    score: str,
    by: list[str] | tuple = (),
    out: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: 1 + rows of the same ``by`` group with a strictly higher score.

    Ties share a rank and leave gaps (90, 90, 80 give 1, 1, 3); NULL scores rank
    after every scored row of their group; NULL group values form a group.
    """
    keys = [*by, score]
    df = Stages(df.sparkSession, "ranking").store(df)
    ranks = total_above(df, score, F.count(F.lit(1)), by, buckets).select(*keys, (1 + F.col("above")).cast("int").alias(out))
    return null_safe_join(df, ranks, keys, "left")
