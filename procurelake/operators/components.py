"""Connected components of a link table, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.sources.staging import Stages


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest id reachable. Alternates two steps until nothing
    changes (Kiveris et al., "Connected Components in MapReduce and Beyond"): tie
    larger neighbours to the smallest one, then smaller neighbours. Links stay as
    many as they were, and each pair of steps shortens all paths at once.
    """

    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a > b").distinct()

    def tie(df: DataFrame, larger: bool) -> DataFrame:
        # a is the node, b a neighbour; small steps see smaller neighbours only.
        around = df.union(df.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else df
        smallest = stages.store(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        joined = around.join(smallest, "a")
        if larger:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
        out = stages.store(tidy(out))
        stages.drop(smallest)
        return out

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stages.store(tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    seen = state(now)
    while seen[0]:
        large = tie(now, larger=True)
        small = tie(large, larger=False)
        stages.drop(now, large)
        now, before, seen = small, seen, state(small)
        if seen == before:
            break
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
