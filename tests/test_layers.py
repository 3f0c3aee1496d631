"""Which tables of one run are stored before others read them."""

from __future__ import annotations

from procurelake.plans.layers import Layers
from procurelake.sources.raw import INCIDENT_SCHEMA, ORDER_SCHEMA, SUPPLIER_SCHEMA, RawInputs, with_row_id

DATES = ("2025-03-05", "2025-03-09", "2025-03-10")
LINES = [(1, 7, "accessories", 2.0, 3.0), (2, 8, "electronics", 1.0, 5.0)]


def test_kpis_read_stored_order_summaries(spark):
    supplier = (10, "Acme", "Oslo", "Norway", "NO", None, None, "2024-01-01", None, None, None)
    tables = [
        spark.createDataFrame([supplier], SUPPLIER_SCHEMA),
        spark.createDataFrame([("1", "10", *DATES, LINES), ("2", "10", *DATES, LINES[:1])], ORDER_SCHEMA),
        spark.createDataFrame([(1, "delay", "high", "2025-03-11", "1", "late")], INCIDENT_SCHEMA),
    ]
    layers = Layers(RawInputs(*map(with_row_id, tables)))
    (row,) = layers.supplier_yearly.collect()
    assert (row.total_orders, row.total_spend, row.incident_count) == (2, 17.0, 2)
    plan = layers.order_summary._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert layers.stored("order_summary") is layers.order_summary
