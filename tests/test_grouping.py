"""Group helpers against brute force: NULL keys match, a hot key holds a third
of the rows, and exactly one row per group is flagged."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from procurelake.operators.grouping import later_copies, mark_first, with_group_size


def _rows():
    rng = random.Random(3)
    rows = []
    for rid in range(300):
        key = "hot" if rid % 3 == 0 else rng.choice(["a", "b", None])
        day = None if rid % 11 == 0 else rng.randint(1, 5)
        rows.append((rid, key, day))
    return rows


def test_with_group_size(spark):
    rows = _rows()
    sizes = Counter(r[1] for r in rows)
    df = spark.createDataFrame(rows, "rid long, k string, day int")
    got = {r.rid: r.n for r in with_group_size(df, ["k"], "n").collect()}
    assert got == {r[0]: sizes[r[1]] for r in rows}


def test_mark_first_picks_smallest_order_then_row_id(spark):
    rows = _rows()
    expected = {}
    for rid, key, day in rows:
        # ascending sort puts NULL first, as Spark orders values
        rank = (day is not None, day or 0, rid)
        if key not in expected or rank < expected[key][0]:
            expected[key] = (rank, rid)
    df = spark.createDataFrame(rows, "rid long, k string, day int")
    flagged = mark_first(df, ["k"], ["rid"], order=[F.col("day")])
    winners = {r.rid for r in flagged.where("_first").collect()}
    assert winners == {v[1] for v in expected.values()}
    assert flagged.count() == len(rows)


def test_later_copies_leave_one_row_of_each_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "rid long, k string, day int")
    copies = {r.rid for r in later_copies(df, ["k", "day"], ["rid"]).collect()}
    first = {}
    for rid, key, day in rows:
        first.setdefault((key, day), rid)
    assert copies == {r[0] for r in rows} - set(first.values())
