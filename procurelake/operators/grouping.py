"""Group-level facts attached back to rows, safe against hot keys.

A window partitioned by a business key sends a whole group through one task;
when one key or one group of copies holds a large share of the rows, that task
dominates the job. These helpers aggregate first (Spark combines partial
aggregates map-side, so a hot group shrinks to one row per task before the
shuffle) and then attach the result back with a join: either on the unique row
id, or on the key. Adaptive execution splits a hot key's rows in such a join only if
the aggregate was stored first, which a ``stage`` function does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the right side's keys are dropped."""
    renamed = right
    aliases = {}
    for i, k in enumerate(keys):
        aliases[k] = f"_jk{i}"
        renamed = renamed.withColumnRenamed(k, aliases[k])
    cond = [left[k].eqNullSafe(renamed[aliases[k]]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*aliases.values())


def with_group_size(
    df: DataFrame, keys: list[str], name: str, stage: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Add ``name``: the number of rows sharing the row's keys (NULL keys match)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    counts = stage(counts) if stage else counts
    return null_safe_join(df, counts, keys, "left")


def mark_first(
    df: DataFrame,
    keys: list[str],
    row_id: list[str],
    order: list[Column] | None = None,
    flag: str = "_first",
    subset: Column | None = None,
) -> DataFrame:
    """Flag exactly one row per group of ``keys`` (NULL keys match).

    The chosen row is the smallest by ``order`` (ascending column values),
    then by ``row_id``. ``row_id`` columns must identify rows uniquely. With
    ``subset`` only rows satisfying it compete (the others are flagged False). The
    winner of each group is found with a partial aggregate and attached back
    by row id, so no group is ever sorted inside a single task.
    """
    order = order or []
    pool = df.where(subset) if subset is not None else df
    rid = F.struct(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(row_id)])
    if order:
        key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], rid.alias("_rid"))
        winners = pool.groupBy(*keys).agg(F.min(key).alias("_w")).select(
            *[F.col(f"_w._rid._r{i}").alias(c) for i, c in enumerate(row_id)]
        )
    elif len(row_id) == 1:
        winners = pool.groupBy(*keys).agg(F.min(row_id[0]).alias(row_id[0])).select(row_id[0])
    else:
        winners = pool.groupBy(*keys).agg(F.min(rid).alias("_w")).select(
            *[F.col(f"_w._r{i}").alias(c) for i, c in enumerate(row_id)]
        )
    winners = winners.withColumn(flag, F.lit(True))
    return df.join(winners, on=row_id, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def later_copies(
    df: DataFrame, keys: list[str], row_id: list[str], stage: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The ``row_id`` of every row but one of each group equal in ``keys`` (NULL keys match).

    Only a 64-bit hash of each row is shuffled to find rows that may have a copy; the keys
    themselves are compared among those. ``stage`` stores both small tables, so that the
    joins with them can be broadcast or split by their true size.
    """
    stage = stage or (lambda table: table)
    hashed = df.select(*row_id, *[k for k in keys if k not in row_id], F.xxhash64(*keys).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    suspects = stage(hashed.join(stage(repeated), "_hash", "left_semi").drop("_hash"))
    return stage(mark_first(suspects, keys, row_id).where(~F.col("_first")).select(*row_id))


def tag_copies(df: DataFrame, copies: DataFrame, row_id: list[str], flag: str = "_copy") -> DataFrame:
    """Add ``flag``: whether the row is listed in ``copies``."""
    marked = df.join(copies.withColumn(flag, F.lit(True)), on=row_id, how="left")
    return marked.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
