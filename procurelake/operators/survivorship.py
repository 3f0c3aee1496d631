"""Business-key deduplication: survivors, losing-id map and key remapping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.numbers import to_integer
from procurelake.operators.grouping import null_safe_join

SURVIVOR_FLAG = "is_survivor"
SURVIVOR_ID = "survivor_id"
DUPLICATE_REASON = "DUPLICATE_ON_BUSINESS_COLUMNS"


def _desc_nulls_last_date(c: Column) -> list[Column]:
    return [c.isNull().cast("int"), F.negative(F.datediff(c, F.lit("1970-01-01").cast("date")))]


def pick_survivors(
    df: DataFrame,
    keys: list[str],
    recency: str,
    id_col: str,
    row_id: str,
    tie_columns: list[str] | None = None,
    null_columns: list[str] | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Flag one survivor per group of ``keys`` (NULL matches NULL).

    The survivor has the latest ``recency`` date, then the lowest ``id_col``,
    NULLs last in both; remaining ties go to the row with the fewest NULL
    columns (of ``null_columns``, if given), then to the smallest values of ``tie_columns``, then to the row id
    (only exact copies are still tied by then). Adds ``survivor_id`` (the
    group's survivor id) and ``is_survivor`` to every row. The winner per group
    is a partial aggregate, so a very large group never sorts in one task. ``stage`` stores
    the winners before they are joined, so that adaptive execution can split such a group.
    """
    tie_columns = tie_columns or []
    nulls = sum((F.col(c).isNull().cast("int") for c in null_columns or df.columns if not c.startswith("_")), F.lit(0))
    order = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(_desc_nulls_last_date(F.col(recency)))],
        F.col(id_col).isNull().cast("int").alias("_id_null"),
        F.col(id_col).alias("_id"),
        nulls.alias("_nulls"),
        F.struct(*[F.col(c).cast("string") for c in tie_columns]).alias("_ties"),
        F.col(row_id).alias("_rid"),
    )
    best = df.groupBy(*keys).agg(F.min(order).alias("_best"))
    best = stage(best) if stage else best
    joined = null_safe_join(df, best, keys, "left")
    return joined.withColumn(SURVIVOR_ID, F.col("_best._id")).withColumn(
        SURVIVOR_FLAG, F.col("_best._rid") == F.col(row_id)
    ).drop("_best")


def survivor_map(survivors: DataFrame, id_col: str = "supplier_id") -> DataFrame:
    """``old_supplier_id -> new_supplier_id`` for ids that lost and survive nowhere.

    An id that lost in several groups maps to the lowest survivor id; an id
    whose group's survivor has the same id is not mapped. No new id is ever an
    old id.
    """
    losers = survivors.where(~F.col(SURVIVOR_FLAG) & (F.col(SURVIVOR_ID) != F.col(id_col)))
    surviving = survivors.where(F.col(SURVIVOR_FLAG)).select(F.col(id_col).alias("_sid")).distinct()
    return (
        losers.join(surviving, losers[id_col] == surviving["_sid"], "left_anti")
        .groupBy(F.col(id_col).alias("old_supplier_id"))
        .agg(F.min(SURVIVOR_ID).alias("new_supplier_id"))
    )


def remap_keys(df: DataFrame, mapping: DataFrame, col: str = "supplier_id") -> DataFrame:
    """Rewrite ``col`` through an old->new id map; unmapped values stay as they are.

    The raw value is parsed with the integer rule first, so ``'100004.0'`` is
    remapped like ``'100004'``; unparseable values and NULL pass unchanged. Adds
    ``remapped``. The map has one row per old id, so no row is multiplied.
    """
    m = mapping.select(F.col("old_supplier_id").alias("_old"), F.col("new_supplier_id").alias("_new"))
    keyed = df.withColumn("_parsed", to_integer(col, df.schema[col].dataType))
    out = keyed.join(m, keyed["_parsed"] == m["_old"], "left")
    return (
        out.withColumn("remapped", F.col("_new").isNotNull())
        .withColumn(
            col,
            F.when(F.col("_new").isNotNull(), F.col("_new").cast(df.schema[col].dataType)).otherwise(F.col(col)),
        )
        .drop("_parsed", "_old", "_new")
    )
