"""Orders wait in quarantine for their supplier and move once, whole, when it is added."""

from __future__ import annotations

import tempfile

import pytest

from procurelake.plans import replay
from procurelake.plans.replay import OrderTables
from procurelake.sources.raw import ORDER_SCHEMA


def order(number, supplier, lines, day="2025-03-05"):
    return (number, supplier, day, "2025-03-09", "2025/3/10", [(i, 7, "accessories", quantity, 2.5) for i, quantity in lines])


@pytest.fixture
def tables(spark):
    rows = [
        order("1", "10", [(1, 1.0)]),
        order("2", "20.0", [(2, 12.5), (3, None)]),
        order("2", "20", [(2, 12.5), (3, None)]),
        # The same number under a known and an unknown supplier; one line is equal in both.
        order("3", "10", [(4, 2.4), (5, 1.0)]),
        order("3", "20", [(4, 2.4), (5, 1.4)]),
        order("4", "30", []),
        order("5", "20", [(6, 1.0)], day="2025-04-01"),
        order(None, "20", [(7, 1.0)]),
    ]
    made = OrderTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    made.load(spark.createDataFrame(rows, ORDER_SCHEMA), suppliers(spark, 10))
    return made


def suppliers(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "supplier_id long")


def state(tables):
    orders = sorted((r.order_id, r.supplier_id, r.item_count, r.replayed) for r in tables.read(replay.ORDERS).collect())
    items = sorted((r.order_id, r.item_id, r.quantity) for r in tables.read(replay.ITEMS).collect())
    waiting = sorted((r.order_id or "", r.supplier_id, r.quarantine_reason) for r in tables.read(replay.ORDER_QUARANTINE).collect())
    return orders, items, waiting


def test_replay_moves_only_orders_of_added_suppliers(spark, tables):
    orders, _, waiting = state(tables)
    assert orders == [(1, 10, 1, False), (3, 10, 2, False)] and len(waiting) == 6

    assert tables.replay(suppliers(spark, 10, 20, 20)) == 2
    orders, items, waiting = state(tables)
    assert orders == [(1, 10, 1, False), (2, 20, 2, True), (3, 10, 2, False), (3, 20, 2, True)]
    # Quantities 1.0 and 1.4 both round to 1, but the lines differ as received.
    assert items == [(1, 1, 1), (2, 2, 13), (2, 3, None), (3, 4, 2), (3, 5, 1), (3, 5, 1)]
    assert [(w[0], w[2]) for w in waiting] == [
        ("", "missing_values"),
        ("2", "full_duplicated_line"),
        ("4", "supplier_id_not_in_reference"),
        ("5", "delivery_date_expected_before_order_date"),
    ]
    assert [r.item_id for r in tables.read(replay.ITEM_QUARANTINE).collect()] == ["4"]


def test_a_further_replay_changes_nothing(spark, tables):
    known = suppliers(spark, 10, 20)
    tables.replay(known)
    before = state(tables)
    assert tables.replay(known) == 0 and state(tables) == before


def test_a_stopped_replay_changes_nothing(spark, tables, monkeypatch):
    before = state(tables)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables.store, "write", stop)
    with pytest.raises(KeyboardInterrupt):
        tables.replay(suppliers(spark, 10, 20))
    monkeypatch.undo()
    assert state(tables) == before
    assert tables.replay(suppliers(spark, 10, 20)) == 2
