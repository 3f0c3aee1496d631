"""Frequency-based spelling correction with an exact, partitioned similarity join.

A rare value is replaced by the most similar frequent value when their
similarity is strictly above a threshold. Similarity is normalised Levenshtein:
``100 * (1 - lev(a, b) / max(len(a), len(b)))``.

Candidate pairs are generated without comparing every rare value with every
frequent one. A frequent value ``b`` of length ``m`` can only be similar enough
to strings within ``K(m)`` edits (``K`` follows from the threshold), so ``b`` is
cut into ``K + 1`` segments: by the pigeonhole principle a similar string keeps
one segment intact, shifted by at most ``K`` positions. Frequent values emit
their segments; rare values emit the substrings at every admissible segment
position; the equi-join on (segment text, length of ``b``, segment number)
yields every similar pair - and few others - which are then scored exactly
with Spark's native ``levenshtein``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, col: str, min_count: int = 2, out: str = "occurrences") -> DataFrame:
    """Non-NULL values seen on more than ``min_count`` rows, with their row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(out))
        .where(F.col(out) > min_count)
    )


def _n_max(m: Column, threshold: float) -> Column:
    # Longest partner length that can still be similar to a string of length m.
    return (F.ceil(m * F.lit(100.0 / threshold)) - 1).cast("int")


def _max_edits(m: Column, threshold: float) -> Column:
    # Most edits a similar pair involving a string of length m can have.
    return F.greatest(F.ceil(_n_max(m, threshold) * F.lit((100.0 - threshold) / 100.0)) - 1, F.lit(0)).cast("int")


def _segment_start(m: Column, k: Column, i: Column) -> Column:
    return F.floor(i * m / (k + 1)).cast("int")


def _segment_length(m: Column, k: Column, i: Column) -> Column:
    return (F.floor((i + 1) * m / (k + 1)) - F.floor(i * m / (k + 1))).cast("int")


def similar_pairs(rare: DataFrame, frequent: DataFrame, threshold: float = 85) -> DataFrame:
    """All (value, ref, similarity) with similarity strictly above ``threshold``.

    ``rare`` has a ``value`` column, ``frequent`` a ``ref`` column; both are
    distinct values.
    """
    if not 0 < threshold < 100:
        raise ValueError("threshold must be strictly between 0 and 100")
    b = frequent.select("ref").withColumn("_m", F.length("ref")).withColumn("_k", _max_edits(F.col("_m"), threshold))
    b = b.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_k"))))
    b = b.select(
        "ref",
        "_m",
        "_i",
        F.substring(
            "ref",
            _segment_start(F.col("_m"), F.col("_k"), F.col("_i")) + 1,
            _segment_length(F.col("_m"), F.col("_k"), F.col("_i")),
        ).alias("_seg"),
    )

    a = rare.select("value").withColumn("_n", F.length("value"))
    a = a.withColumn(
        "_m",
        F.explode(
            F.sequence(
                (F.floor(F.col("_n") * F.lit(threshold / 100.0)) + 1).cast("int"),
                _n_max(F.col("_n"), threshold),
            )
        ),
    )
    a = a.withColumn("_k", _max_edits(F.col("_m"), threshold))
    a = a.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_k"))))
    a = a.withColumn("_len", _segment_length(F.col("_m"), F.col("_k"), F.col("_i")))
    a = a.withColumn("_d", F.explode(F.sequence(-F.col("_k"), F.col("_k"))))
    a = a.withColumn("_q", _segment_start(F.col("_m"), F.col("_k"), F.col("_i")) + F.col("_d"))
    a = a.where((F.col("_q") >= 0) & (F.col("_q") + F.col("_len") <= F.col("_n")) & (F.col("_len") > 0))
    a = a.select("value", "_m", "_i", F.substring("value", F.col("_q") + 1, F.col("_len")).alias("_seg"))

    pairs = a.join(b, on=["_seg", "_m", "_i"], how="inner").select("value", "ref").distinct()
    longest = F.greatest(F.length("value"), F.length("ref"))
    sim = F.lit(100.0) * (F.lit(1.0) - F.levenshtein("value", "ref") / longest)
    return pairs.withColumn("similarity", sim).where(F.col("similarity") > F.lit(float(threshold)))


def best_corrections(df: DataFrame, col: str, min_count: int = 2, threshold: float = 85) -> DataFrame:
    """``value -> corrected`` for rare values that have a similar frequent value.

    Among candidates the highest similarity wins, then the more frequent
    reference, then the alphabetically first.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("_cnt"))
    frequent = counts.where(F.col("_cnt") > min_count).select(F.col("value").alias("ref"), F.col("_cnt").alias("_ref_cnt"))
    rare = counts.where(F.col("_cnt") <= min_count).select("value")
    pairs = similar_pairs(rare, frequent.select("ref"), threshold).join(frequent, "ref")
    # Best (similarity, frequency) per value; the smallest ref among equals.
    best = pairs.groupBy("value").agg(F.max(F.struct("similarity", "_ref_cnt")).alias("_top"))
    winners = pairs.join(best, "value").where(
        (F.col("similarity") == F.col("_top.similarity")) & (F.col("_ref_cnt") == F.col("_top._ref_cnt"))
    )
    return winners.groupBy("value").agg(F.min("ref").alias("corrected"), F.max("similarity").alias("similarity"))


def correct_by_frequency(
    df: DataFrame,
    col: str,
    min_count: int = 2,
    threshold: float = 85,
    out: str | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace rare spellings in ``col`` by their best frequent match.

    NULLs pass through; with no frequent values nothing changes. Frequency is
    counted over every row of ``df``. Writes the result to ``out`` (default:
    ``col`` itself). ``stage`` stores the corrections before the join, so that it can be
    broadcast, or the rows of a very common value split.
    """
    fixes = best_corrections(df, col, min_count, threshold).select(
        F.col("value").alias("_fix_value"), F.col("corrected").alias("_fix")
    )
    fixes = stage(fixes) if stage else fixes
    target = out or col
    return (
        df.join(fixes, df[col] == fixes["_fix_value"], "left")
        .withColumn(target, F.coalesce(F.col("_fix"), F.col(col)))
        .drop("_fix_value", "_fix")
    )
