"""Versions of suppliers and lookups as of a date, with gaps, ties and missing dates."""

from __future__ import annotations

from datetime import date as D

from procurelake.operators import history


def test_versions_valid_on_a_date(spark):
    first, second, third = D(2024, 1, 1), D(2024, 6, 1), D(2025, 1, 1)
    versions = [
        (1, "Old", "Rome", first), (1, "New", None, second), (1, "New", "Oslo", second), (1, "New", "Oslo", second),
        (1, None, "Bonn", third), (1, "Zed", "Bonn", third), (1, "Lost", "Bonn", None), (2, "Two", "Kyiv", third),
    ]
    periods = history.validity_periods(
        spark.createDataFrame(versions, "id long, name string, city string, valid_from date"), "id", "valid_from", ["name", "city"]
    )
    assert sorted(tuple(r) for r in periods.collect()) == [
        (1, "New", "Oslo", second, D(2024, 12, 31)), (1, "Old", "Rome", first, D(2024, 5, 31)),
        (1, "Zed", "Bonn", third, None), (2, "Two", "Kyiv", third, None),
    ]
    days = [(1, D(2023, 12, 31)), (1, first), (1, D(2024, 5, 31)), (1, second), (1, D(2030, 1, 1)), (1, None), (2, first), (3, third), (None, third)]
    orders = spark.createDataFrame([(i, *d) for i, d in enumerate(days)], "n int, id long, day date")
    found = history.as_of(orders, periods, "id", "day", ["name", "valid_from"]).orderBy("n").collect()
    assert [(r.name, r.valid_from) for r in found] == [
        (None, None), ("Old", first), ("Old", first), ("New", second), ("Zed", third), (None, None), (None, None), (None, None), (None, None),
    ]
