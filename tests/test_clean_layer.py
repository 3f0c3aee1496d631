"""Order, line and incident checks, supplier survivors and category metrics, worked out by hand."""

from __future__ import annotations

import datetime as dt

from procurelake.operators import survivorship
from procurelake.plans import cleaning
from procurelake.sources.raw import INCIDENT_SCHEMA, ORDER_SCHEMA, with_row_id

LINE = (1, 7, "accessories", 2.5, 3.0)
OTHER = (2, 7, "accessories", None, 3.0)
DATES = ("2025-03-05", "2025-03-09", "10-3-2025")

#: Each order with the reason for which it is rejected.
ORDERS = [
    (("1", "10", *DATES, [LINE, LINE, OTHER]), None),
    (("1.0", " 10 ", "2025/3/5", *DATES[1:], [LINE, LINE, OTHER]), "full_duplicated_line"),
    (("1", "10", *DATES, [LINE]), None),
    (("2", "10", *DATES, []), None),
    (("2", "10", *DATES, None), "missing_values"),
    (("3", "None", *DATES, [LINE]), "missing_values"),
    (("3.5", "N/A", *DATES, [LINE]), "invalid_order_id"),
    (("3", "N/A", *DATES, [LINE]), "invalid_supplier_id"),
    (("4", "10", "2025-03-05", "2025-03-04", "2025-03-01", [LINE]), "delivery_date_expected_before_order_date"),
    (("4", "11", "2025-03-05", "2025-03-05", "2025-03-01", [LINE]), "delivery_date_actual_before_order_date"),
    (("4", "11", *DATES, [LINE]), "supplier_id_not_in_reference"),
    (("5", "10", "2025-02-30", "2025-03-04", "2025-03-01", [(5, 8, None, -1.0, None)]), None),
]


def checked_orders(spark):
    orders = with_row_id(spark.createDataFrame([o for o, _ in ORDERS], ORDER_SCHEMA).coalesce(1))
    return cleaning.check_orders(orders, spark.createDataFrame([(10,), (10,), (None,)], "supplier_id long"))


def test_each_order_gets_the_first_reason_it_earns(spark):
    found = checked_orders(spark).orderBy("_rid").collect()
    assert [r.quarantine_reason for r in found] == [reason for _, reason in ORDERS]
    headers = cleaning.order_headers(checked_orders(spark)).collect()
    assert sorted((h.order_id, h.order_date) for h in headers if h.order_id != 5) == [(n, dt.date(2025, 3, 5)) for n in (1, 1, 2)]
    assert [h.order_date for h in headers if h.order_id == 5] == [None]


def test_repeated_lines_are_kept_once(spark):
    items = cleaning.check_items(checked_orders(spark))
    kept = sorted((i.order_id, i.item_index, i.item_id, i.quantity) for i in cleaning.clean_items(items).collect())
    # The same line at another place in its order is another line; its copy at place 0 is not.
    assert kept == [(1, 0, 1, 3), (1, 1, 1, 3), (1, 2, 2, None), (5, 0, 5, None)]
    assert cleaning.item_quarantine(items).count() == 1


def test_incident_reasons(spark):
    row = lambda number, order: (number, " Quality_Issue", "HIGH ", "2025-3-5", order, " late ")
    rows = [row(1, "1.0"), row(2, "1"), row(2, "1"), row(None, "1"), row(3, None), row(4, "x"), row(5, "99")]
    checked = cleaning.check_incidents(spark.createDataFrame(rows, INCIDENT_SCHEMA), spark.createDataFrame([(1,), (1,)], "order_id long"))
    reasons = sorted((r.incident_id or 0, r.quarantine_reason) for r in checked.where("quarantine_reason is not null").collect())
    assert reasons == [
        (0, "missing_incident_id"),
        (2, "duplicate_incident_id"),
        (2, "duplicate_incident_id"),
        (3, "missing_order_id"),
        (4, "invalid_order_id"),
        (5, "order_id_not_in_reference"),
    ]
    (valid,) = cleaning.clean_incident_rows(checked).collect()
    assert valid[:] == (1, 1, "Quality Issue", "High", dt.date(2025, 3, 5), "late")


def test_survivors_and_remapped_orders(spark):
    day = dt.date
    rows = [
        (0, 5, "Acme", None, day(2024, 1, 1)),
        (1, 3, "Acme", None, day(2024, 1, 1)),
        (2, 9, "Acme", None, None),
        (3, 3, "Acme", "Rome", day(2020, 1, 1)),
        (4, 9, "Acme", "Rome", day(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "rid long, supplier_id long, name string, city string, changed date")
    ranked = survivorship.pick_survivors(df, ["name", "city"], "changed", "supplier_id", "rid")
    assert {r.rid for r in ranked.where("is_survivor").collect()} == {1, 4}
    mapping = survivorship.survivor_map(ranked)
    # 3 and 9 survive in one group each, so only 5 is an old id.
    assert [m[:] for m in mapping.collect()] == [(5, 3)]
    orders = spark.createDataFrame([("5.0",), ("5",), ("9",), ("x",), (None,)], "supplier_id string")
    moved = survivorship.remap_keys(orders, mapping).collect()
    assert sorted(((r.supplier_id or ""), r.remapped) for r in moved) == [("", False), ("3", True), ("3", True), ("9", False), ("x", False)]
