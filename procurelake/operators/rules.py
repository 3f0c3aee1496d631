"""Validation rules that tag rows with the first quarantine reason they earn.

A rule chain keeps every row and fills one ``quarantine_reason`` column: a rule
only tags rows that are still valid, so the reason is always the first failed
rule. The frame is split into valid rows and quarantine rows once, at the end.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "quarantine_reason"
STAMP = "quarantine_timestamp"


class Split(NamedTuple):
    """Valid rows and quarantined rows of one validation."""

    valid: DataFrame
    quarantine: DataFrame


def start_rules(df: DataFrame) -> DataFrame:
    """Add an empty reason column."""
    return df.withColumn(REASON, F.lit(None).cast("string"))


def still_valid() -> Column:
    return F.col(REASON).isNull()


def tag(df: DataFrame, failed: Column, reason: Column | str) -> DataFrame:
    """Tag rows that are still valid and satisfy ``failed`` with ``reason``."""
    value = F.lit(reason) if isinstance(reason, str) else reason
    return df.withColumn(REASON, F.when(still_valid() & failed, value).otherwise(F.col(REASON)))


def tag_reason(df: DataFrame, reason: Column) -> DataFrame:
    """Tag still-valid rows with a computed reason (NULL means the rule passed)."""
    return df.withColumn(REASON, F.coalesce(F.col(REASON), reason))


def split(df: DataFrame) -> Split:
    """Split a tagged frame into (valid without the reason column, rejected)."""
    return Split(df.where(still_valid()).drop(REASON), df.where(~still_valid()))


def stringify(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column as text, nested ones included; NULL stays NULL."""
    cols = columns or df.columns
    return df.select([F.col(c).cast("string").alias(c) for c in cols])


def quarantine_rows(
    rejected: DataFrame, columns: list[str], run_ts: dt.datetime | None = None
) -> DataFrame:
    """Rejected rows as stored in a quarantine table: text columns, reason, run stamp.

    ``run_ts`` is one timestamp for the whole run; when omitted the query's
    start time is used.
    """
    stamp = F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp()
    return rejected.select(
        *[F.col(c).cast("string").alias(c) for c in columns],
        F.col(REASON),
        stamp.alias(STAMP),
    )


def combine_quarantine(*rejects: DataFrame) -> DataFrame:
    """Stack quarantine frames by column name, keeping duplicates."""
    out = rejects[0]
    for r in rejects[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out
