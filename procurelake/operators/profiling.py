"""Data profiles and audits: single-pass counts, duplicate groups, cell changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.text import is_blank, is_missing


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: per column, the rows where it is NULL or blank (spaces only).

    Sentinel words such as ``'n/a'`` are values here. One scan, one aggregate.
    """
    cols = columns or [c for c in df.columns if not c.startswith("_")]
    return df.agg(*[F.count_if(is_blank(c)).cast("bigint").alias(c) for c in cols])


def missing_report(df: DataFrame, columns: list[str] | None = None, array_columns: tuple = ()) -> DataFrame:
    """Long form ``column_name, missing_count``: NULL, blank or nan/none/null text.

    Array columns count only when NULL. One aggregate pass, then an unpivot;
    an empty input gives 0 for every column.
    """
    cols = columns or [c for c in df.columns if not c.startswith("_")]
    wide = df.agg(
        *[
            F.coalesce(F.count_if(is_missing(c, text=c not in array_columns)), F.lit(0)).cast("bigint").alias(c)
            for c in cols
        ]
    )
    return wide.unpivot([], cols, "column_name", "missing_count")


def missing_columns(df: DataFrame, columns: list[str], array_columns: tuple = ()) -> DataFrame:
    """Add ``missing_columns``: the missing columns of each row, in table order."""
    flags = [F.when(is_missing(c, text=c not in array_columns), F.lit(c)) for c in columns]
    return df.withColumn("missing_columns", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def duplicate_groups(df: DataFrame, keys: list[str], id_col: str | None = None) -> DataFrame:
    """Groups of raw ``keys`` values (NULL matches NULL) found on more than one row.

    Adds ``row_count`` and, with ``id_col``, ``supplier_ids`` (distinct ids in
    the group). Sorted by ``row_count`` descending for reporting.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if id_col:
        aggs.append(F.count_distinct(id_col).alias("supplier_ids"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("row_count") > 1).orderBy(F.col("row_count").desc())


def repeated_keys(df: DataFrame, key: str, version_columns: list[str]) -> DataFrame:
    """Keys found on two or more rows, with their row count and distinct versions.

    Versions compare ``version_columns`` exactly, NULL equal to NULL. Computed
    as two partial aggregates, so hot keys are combined map-side.
    """
    versions = df.groupBy(key, *version_columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("occurrences") > 1)
    )


def audit_changes(df: DataFrame, key: str, pairs: dict[str, tuple]) -> DataFrame:
    """One row per changed cell, read from a frame holding both versions.

    ``pairs`` maps a column name to (before column, after column); both are
    compared as text, NULL-safely. ``change_type`` is TO_NULL when the new
    value is NULL, else CHANGED. Each input row is paired with its own cleaned
    form, so there is no join and repeated rows each give their own rows.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(before).cast("string").alias("before_value"),
                F.col(after).cast("string").alias("after_value"),
            )
            for name, (before, after) in pairs.items()
        ]
    )
    exploded = df.select(F.col(key), F.inline(cells))
    return exploded.where(~F.col("before_value").eqNullSafe(F.col("after_value"))).withColumn(
        "change_type",
        F.when(F.col("after_value").isNull(), F.lit("TO_NULL")).otherwise(F.lit("CHANGED")),
    )
