"""Distributed competition ranking against a brute-force count, on both paths
(single window and quantile buckets), with ties, NULL scores and NULL groups."""

from __future__ import annotations

import random

import pytest

from procurelake.operators.ranking import rank_desc


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(400):
        group = rng.choice([2023, 2024, None])
        score = None if i % 37 == 0 else float(rng.randint(0, 40))
        rows.append((i, group, score))
    # a hot score shared by many rows of one group
    rows += [(1000 + i, 2024, 25.0) for i in range(60)]
    return rows


def _brute_force(rows, grouped: bool):
    out = {}
    for rid, group, score in rows:
        peers = [r for r in rows if not grouped or r[1] == group]
        if score is None:
            rank = 1 + sum(1 for r in peers if r[2] is not None)
        else:
            rank = 1 + sum(1 for r in peers if r[2] is not None and r[2] > score)
        out[rid] = rank
    return out


@pytest.mark.parametrize("buckets", [None, 5])
@pytest.mark.parametrize("grouped", [False, True])
def test_rank_matches_brute_force(spark, buckets, grouped):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, year int, score double")
    by = ["year"] if grouped else []
    ranked = rank_desc(df, "score", by=by, out="r", buckets=buckets)
    got = {r.id: r.r for r in ranked.select("id", "r").collect()}
    assert got == _brute_force(rows, grouped)
