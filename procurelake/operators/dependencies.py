"""Columns that nearly always determine another one, and the values that break the rule."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.sources.staging import Stages

CONFLICT_SCHEMA = (
    "determinant string, dependent string, determinant_value string, expected_value string, found_value string, line_count long"
)


def dependency_conflicts(rows: DataFrame, columns: list[str], min_share: float = 0.95) -> DataFrame:
    """Values that break an approximate dependency between two of the text ``columns``.

    The expected value of a determinant value is the most frequent dependent one; ties go to
    the lowest, NULL last. One column determines another if at least ``min_share`` of the rows
    have the expected value and it has at most half as many values as rows. Rows with a NULL
    determinant don't count; a NULL dependent is a value like any other.
    """
    stages = Stages(rows.sparkSession, "dependencies")
    found = []
    for pair in combinations(columns, 2):
        # Both directions read the same counts, which are far fewer than the rows.
        counts = stages.store(rows.groupBy(*pair).agg(F.count("*").alias("n")))
        for determinant, dependent in (pair, pair[::-1]):
            value, other = F.col(determinant), F.col(dependent)
            first = F.min(F.struct((-F.col("n")).alias("less"), other.isNull().alias("missing"), other.alias("expected")))
            best = counts.where(value.isNotNull()).groupBy(value.alias("_value")).agg(first.alias("_best"), F.sum("n").alias("_rows"))
            best = stages.store(best)
            total, usual, values = best.agg(F.sum("_rows"), F.sum(-F.col("_best.less")), F.count("*")).first()
            if not total or usual / total < min_share or 2 * values > total:
                continue
            broken = counts.join(best, value == F.col("_value")).where(~other.eqNullSafe(F.col("_best.expected")))
            names = [F.lit(determinant).alias("determinant"), F.lit(dependent).alias("dependent")]
            found.append(broken.select(
                *names, value.alias("determinant_value"), F.col("_best.expected").alias("expected_value"),
                other.alias("found_value"), F.col("n").alias("line_count"),
            ))
    empty = rows.sparkSession.createDataFrame([], CONFLICT_SCHEMA)
    return reduce(DataFrame.unionByName, found, empty)
