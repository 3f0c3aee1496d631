"""Linking suppliers that are registered under several spellings. All rows are made up."""

from __future__ import annotations

import pytest

from procurelake.operators.linkage import candidate_pairs, comparable, company_groups
from procurelake.sources.staging import Stages

COLUMNS = "supplier_id long, supplier_name string, city string, country string, phone_number string, contact_email string, contact_name string, contact_surname string, id string"
SYLLABLES = "ba do fe gi ka lu me no pi ra so tu".split()


def _supplier(i: int) -> tuple:
    word = lambda n: "".join(SYLLABLES[(n // 12**k) % 12] for k in range(4)).title()
    name, person = word(7919 * i + 5), word(104729 * i + 11)
    return (i, f"{name} GmbH", ("Bonn", "Lyon", "Oslo")[i % 3], ("Germany", "France", "Norway")[i % 3], f"0{21000000 + 977 * i}", f"{person}@{name}.example", person, word(31 * i + 3), "x")


@pytest.fixture(scope="module")
def suppliers(spark):
    rows = [_supplier(i) for i in range(1, 201)]
    changed = lambda i, new_id, **values: tuple({**dict(zip([c.split()[0] for c in COLUMNS.split(", ")], rows[i - 1])), "supplier_id": new_id, **values}.values())
    rows += [
        changed(10, 1010, supplier_name=rows[9][1].replace("GmbH", "G.m.b.H."), phone_number=None),
        changed(20, 1020, contact_email=None, supplier_name=rows[19][1][0] + rows[19][1][2:]),
        changed(30, 1030, contact_email="moved@other.example", contact_name=None),
        changed(30, 1031, phone_number="n/a", city=rows[29][2].upper() + " "),
        # Another company in the same town that gives the same placeholders.
        (2000, "Quixham Ltd", "Bonn", "Germany", "n/a", "unknown", "N/A", "???", "x"),
        (2001, "Vorzell AG", "Bonn", "Germany", "n/a", "unknown", "N/A", "???", "x"),
        (2002, None, None, None, None, None, None, None, None),
        (2003, None, None, None, None, None, None, None, None),
        (None, "Lost", "Bonn", "Germany", None, None, None, None, None),
    ]
    return spark.createDataFrame(rows + rows[:5], COLUMNS)


def test_respelled_suppliers_join_one_group(spark, suppliers):
    found = {r.supplier_id: r.group_id for r in company_groups(suppliers, Stages(spark, "test")).collect()}
    together = {i: g for i, g in found.items() if i != g}
    assert together == {1010: 10, 1020: 20, 1030: 30, 1031: 30}
    assert len(found) == 208


def test_empty_master_has_no_groups(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert company_groups(empty, Stages(spark, "test")).count() == 0


def test_pairs_grow_with_the_records(spark):
    rows = [(i, "Same Name", "Bonn", "Germany", "0228123456", "same@mail.example", "Ada", "Same", "x") for i in range(500)]
    records = comparable(spark.createDataFrame(rows, COLUMNS), "supplier_id")
    assert candidate_pairs(records).count() == 499
