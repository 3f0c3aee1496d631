"""Supplier scores, ranking, reshaping and score reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.operators.grouping import null_safe_join
from procurelake.operators.marts import ATTRIBUTES
from procurelake.operators.ranking import rank_desc

# Weights of the delivery, incident and activity scores in the supplier score.
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)
SCORE_TYPES = ("delivery_score", "incident_score", "activity_score", "supplier_score")


def _scores(df: DataFrame, max_spend: Column, weights: tuple) -> DataFrame:
    rate = F.try_divide(F.col("incident_count"), F.col("total_orders"))
    w_delivery, w_incident, w_activity = weights
    return (
        df.withColumn("delivery_score", F.col("on_time_delivery_rate") * 100)
        .withColumn("incident_rate_capped", F.when(rate > 1, F.lit(1.0)).otherwise(rate).cast("double"))
        .withColumn("incident_score", (1 - F.col("incident_rate_capped")) * 100)
        .withColumn("activity_score", F.try_divide(F.col("total_spend"), max_spend) * 100)
        .withColumn(
            "supplier_score",
            w_delivery * F.col("delivery_score")
            + w_incident * F.col("incident_score")
            + w_activity * F.col("activity_score"),
        )
    )


def add_scores(kpis: DataFrame, weights: tuple = DEFAULT_WEIGHTS, by: list[str] | tuple = ()) -> DataFrame:
    """Delivery, incident, activity and weighted supplier scores.

    ``incident_rate_capped`` is incidents per order capped at 1 (NULL stays
    NULL); ``activity_score`` divides spend by the largest spend of the table,
    or of the ``by`` group, and is NULL when that maximum is NULL or 0. The
    table-wide maximum is a scalar subquery, not a value collected by the caller.
    """
    if not by:
        return _scores(kpis, kpis.agg(F.max("total_spend")).scalar(), weights)
    maxima = kpis.groupBy(*by).agg(F.max("total_spend").alias("_max_spend"))
    joined = null_safe_join(kpis, maxima, list(by), "left")
    return _scores(joined, F.col("_max_spend"), weights).drop("_max_spend")


def rank_suppliers(scores: DataFrame, by: list[str] | tuple = (), out: str = "supplier_rank") -> DataFrame:
    """Competition rank by descending supplier score, NULL scores last.

    Across all rows by default; within each ``by`` group otherwise.
    """
    return rank_desc(scores, "supplier_score", by=by, out=out)


def scores_long(ranked: DataFrame) -> DataFrame:
    """Four rows per supplier-year, one per score type; NULL scores are kept."""
    return ranked.select("supplier_id", *ATTRIBUTES, "year", "supplier_rank", *SCORE_TYPES).unpivot(
        ["supplier_id", *ATTRIBUTES, "year", "supplier_rank"], list(SCORE_TYPES), "score_type", "score_value"
    )


def score_histogram(scores: DataFrame, bins: int = 10, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Scored rows per equal-width bin between ``low`` and ``high``; empty bins are 0.

    The top edge belongs to the last bin. Counting is one partial aggregate;
    the bin list is generated from ``bins``.
    """
    width = (high - low) / bins
    scored = scores.where(F.col("supplier_score").isNotNull())
    b = F.least(F.greatest(F.floor((F.col("supplier_score") - low) / width), F.lit(0)), F.lit(bins - 1))
    counts = scored.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("supplier_years"))
    spine = scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(low) + F.col("bin") * width).cast("double").alias("lower"),
        (F.lit(low) + (F.col("bin") + 1) * width).cast("double").alias("upper"),
        F.coalesce(F.col("supplier_years"), F.lit(0)).cast("bigint").alias("supplier_years"),
    )


def _report_order() -> list[Column]:
    return [
        F.col("supplier_rank").asc_nulls_last(),
        F.col("supplier_id").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
    ]


def top_suppliers(ranked: DataFrame, k: int = 20) -> DataFrame:
    """The k best supplier-years: rank, id, year and score (a distributed top-k)."""
    return ranked.orderBy(*_report_order()).limit(k).select("supplier_rank", "supplier_id", "year", "supplier_score")


def top_score_breakdown(ranked: DataFrame, k: int = 10) -> DataFrame:
    """The k best supplier-years with their four scores side by side."""
    return ranked.orderBy(*_report_order()).limit(k).select("supplier_id", "year", *SCORE_TYPES)


def lookup_scores(
    ranked: DataFrame, year: int | None = None, supplier_id: int | None = None, limit: int = 1000
) -> DataFrame:
    """Score rows matching the given year and supplier id, best first, capped.

    An absent parameter filters nothing; 0 is a real value. Filtering happens
    after ranking, so ranks stay table-wide.
    """
    out = ranked
    if year is not None:
        out = out.where(F.col("year") == F.lit(int(year)))
    if supplier_id is not None:
        out = out.where(F.col("supplier_id") == F.lit(int(supplier_id)))
    return out.orderBy(*_report_order()).limit(int(limit))


def score_trend(ranked_in_year: DataFrame, rank: str = "rank_in_year") -> DataFrame:
    """Each supplier-year beside the supplier's previous scored year.

    ``score_change`` and ``rank_change`` compare with that year (a positive
    rank change is a fall in the ranking); ``falling`` flags a lower score.
    The window is partitioned by supplier, and a supplier has one row per
    active year, so no partition grows with the order volume.
    """
    w = Window.partitionBy("supplier_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_score = F.lag("supplier_score").over(w)
    prev_rank = F.lag(rank).over(w)
    return ranked_in_year.select(
        "supplier_id",
        "year",
        "supplier_score",
        F.col(rank),
        prev_year.alias("previous_year"),
        prev_score.alias("previous_score"),
        prev_rank.alias("previous_rank"),
        (F.col("supplier_score") - prev_score).alias("score_change"),
        (F.col(rank) - prev_rank).alias("rank_change"),
        (F.col("supplier_score") < prev_score).alias("falling"),
    )
