"""Orders that arrive again in a later batch, by hand-worked rows made up for the test."""

from __future__ import annotations

from pyspark.sql.types import LongType

from procurelake.sources.raw import INCIDENT_SCHEMA, ORDER_SCHEMA
from procurelake.streaming.orders import OrderRefresh, current_supplier_months, current_table, fingerprint


def test_fingerprints_are_short_and_tell_nulls_apart(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None), ("a", None)], "x string, y string")
    prints = rows.select(fingerprint(["x", "y"]).alias("f"))
    assert prints.schema["f"].dataType == LongType()
    first, second, third = (r.f for r in prints.collect())
    assert first != second == third


def test_copies_and_versions_in_a_later_batch(spark, tmp_path):
    line = (1, 5, "electronics", 2.4, 10.0)
    order = ("1", "7", "2025-01-02", "2025-01-05", "2025-01-04", [line])
    later = ("1", "7", "2025-01-02", "2025-01-05", "2025-01-09", [line])
    suppliers = spark.createDataFrame([(7,)], "supplier_id long")
    incidents = spark.createDataFrame([(1, "x", "high", "2025-01-03", "1", None)], INCIDENT_SCHEMA)
    refresh = OrderRefresh(spark, str(tmp_path), suppliers, incidents)
    unreadable = ("PO-1", *order[1:])
    for number, rows in enumerate([[unreadable], [order], [order, later]]):
        refresh.write_batch(spark.createDataFrame(rows, ORDER_SCHEMA), number)
    assert current_table(spark, str(tmp_path), "silver_orders").count() == 2
    assert [r.quantity for r in current_table(spark, str(tmp_path), "silver_items").collect()] == [2]
    assert current_table(spark, str(tmp_path), "quarantine_silver_orders").count() == 2
    month = current_supplier_months(spark, str(tmp_path)).first()
    # Both versions of the order count, and the line and the incident once for each of them.
    assert (month.total_orders, month.total_quantity, month.total_spend, month.incident_count) == (1, 8, 80.0, 4)
