"""Calendar spines, dense supplier panels and rolling KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.operators.marts import ATTRIBUTES, KPI_COLUMNS

FILLED_WITH_ZERO = ("total_orders", "total_quantity", "total_spend")


def calendar_months(df: DataFrame, col: str = "month_date") -> DataFrame:
    """Every first-of-month date from the column's minimum to its maximum, inclusive.

    A single-row aggregate feeds ``sequence``; the output size is the length of
    the date range, never the size of the data.
    """
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(col))


def calendar_years(df: DataFrame, col: str = "year") -> DataFrame:
    """Every year from the column's minimum to its maximum, inclusive."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).cast("int").alias(col))


def _densify(kpis: DataFrame, period: str, lo, hi, step=None) -> DataFrame:
    # Each supplier generates its own periods from the global bounds (two scalar
    # subqueries), so the panel is built without a cross join.
    seq = F.sequence(lo, hi, step) if step is not None else F.sequence(lo, hi)
    suppliers = kpis.select("supplier_id").distinct()
    spine = suppliers.select("supplier_id", F.explode(seq).alias(period))
    if period == "year":
        spine = spine.withColumn(period, F.col(period).cast("int"))
    panel = spine.join(kpis.where(F.col(period).isNotNull()), ["supplier_id", period], "left")
    for c in FILLED_WITH_ZERO:
        panel = panel.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(kpis.schema[c].dataType)))
    return panel


def dense_supplier_months(monthly: DataFrame) -> DataFrame:
    """Every supplier with KPI rows x every month of the global range.

    Months without orders have 0 orders, quantity and spend and NULL elsewhere;
    year and month are recomputed from ``month_date``.
    """
    lo = monthly.agg(F.min("month_date")).scalar()
    hi = monthly.agg(F.max("month_date")).scalar()
    panel = _densify(monthly, "month_date", lo, hi, F.expr("INTERVAL 1 MONTH"))
    return panel.select(
        "supplier_id",
        "month_date",
        *KPI_COLUMNS,
        F.year("month_date").alias("year"),
        F.month("month_date").alias("month"),
        *ATTRIBUTES,
    )


def dense_supplier_years(yearly: DataFrame) -> DataFrame:
    """Every supplier with KPI rows x every year of the global range."""
    lo = yearly.agg(F.min("year")).scalar()
    hi = yearly.agg(F.max("year")).scalar()
    return _densify(yearly, "year", lo, hi).select("supplier_id", "year", *KPI_COLUMNS, *ATTRIBUTES)


def rolling_kpis(dense_monthly: DataFrame, months: int = 3) -> DataFrame:
    """Rolling sums of orders and spend, and means of the monthly rates.

    The frame is the current month and the ``months - 1`` before it (fewer at
    the start). Gap months add 0 to the sums and are skipped by the means. The
    window is partitioned by supplier, and every supplier has exactly one row
    per calendar month, so partitions are bounded by the calendar length.
    """
    w = Window.partitionBy("supplier_id").orderBy("month_date").rowsBetween(-(months - 1), 0)
    suffix = f"{months}m"
    return dense_monthly.select(
        "supplier_id",
        "month_date",
        F.sum("total_orders").over(w).cast("bigint").alias(f"rolling_orders_{suffix}"),
        F.sum("total_spend").over(w).cast("double").alias(f"rolling_spend_{suffix}"),
        F.avg("incident_rate").over(w).alias(f"rolling_incident_rate_{suffix}"),
        F.avg("on_time_delivery_rate").over(w).alias(f"rolling_delivery_rate_{suffix}"),
    )
