"""Versions of slowly changing records and lookups as of a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(versions: DataFrame, key: str, valid_from: str, attributes: list[str]) -> DataFrame:
    """One row per version of ``key``: the attributes with ``valid_from`` and ``valid_to``.

    A version is valid from its date until the day before the next later date of the same
    key; the last one has a NULL ``valid_to``. Of versions with the same date the one that
    comes first by the attributes counts, NULL last. Versions without a date are left out.
    """
    # NULL last: a flag in front of each attribute orders before its value does.
    rank = F.struct(*(c for a in attributes for c in (F.col(a).isNull().alias(f"no_{a}"), F.col(a))))
    dated = versions.where(F.col(valid_from).isNotNull())
    # Copies of one version shrink to a row before the shuffle.
    chosen = dated.groupBy(key, valid_from).agg(F.min(rank).alias("best"))
    later = F.lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    return chosen.withColumn("valid_to", F.date_sub(later, 1)).select(
        key, *(F.col(f"best.{a}").alias(a) for a in attributes), F.col(valid_from).alias("valid_from"), "valid_to"
    )


def as_of(facts: DataFrame, history: DataFrame, key: str, on: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that is valid on the date ``on``.

    They are NULL where no version is valid yet or where the date is missing. ``history`` is
    a table of :func:`validity_periods`. Its versions travel as one sorted array for each
    key, so a fact meets one row however many versions there are, and a key with many facts
    can be split by adaptive execution if ``history`` was stored.
    """
    packed = history.groupBy(F.col(key).alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("valid_from", *(c for c in columns if c != "valid_from")))).alias("_versions")
    )
    valid: Column = F.filter("_versions", lambda v: v["valid_from"] <= F.col(on))
    joined = facts.join(packed, F.col(key) == F.col("_key"), "left").withColumn("_version", F.try_element_at(valid, F.lit(-1)))
    return joined.select(*(F.col(f"`{c}`") for c in facts.columns), *(F.col(f"_version.{c}").alias(c) for c in columns))
