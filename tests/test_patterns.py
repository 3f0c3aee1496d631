"""Dependencies between columns and shifts of a rate, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

from procurelake.operators import dependencies, shifts


def plain_conflicts(rows: list[tuple], names: list[str], min_share: float) -> list[tuple]:
    found = []
    for a, b in permutations(range(len(names)), 2):
        counts = Counter((r[a], r[b]) for r in rows if r[a] is not None)
        values = {v for v, _ in counts}
        expected = {v: min((-n, w is None, w or "") for (u, w), n in counts.items() if u == v) for v in values}
        usual, total = -sum(e[0] for e in expected.values()), sum(counts.values())
        if total and usual / total >= min_share and 2 * len(values) <= total:
            best = {v: None if e[1] else e[2] for v, e in expected.items()}
            found += [(names[a], names[b], v, best[v], w, n) for (v, w), n in counts.items() if w != best[v]]
    return sorted(found, key=repr)


def test_conflicts_equal_brute_force(spark):
    draw, names = random.Random(4), ["product", "category", "order"]
    rows = []
    for i in range(600):
        product = draw.choice(["1", "2", "3", "4", None])
        category = {"1": "tools", "2": "tools", "3": None}.get(product, "parts")
        if draw.random() < 0.03:
            category = draw.choice(["misc", "Tools ", None])
        rows.append((product, category, str(i // 2)))
    expected = plain_conflicts(rows, names, 0.9)
    frame = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    assert sorted((tuple(r) for r in dependencies.dependency_conflicts(frame, names, 0.9).collect()), key=repr) == expected
    assert expected and dependencies.dependency_conflicts(frame.limit(0), names).count() == 0


def test_periods_equal_all_cuts():
    draw = random.Random(6)

    def cost(counts, hits, starts, penalty):
        spans = zip(starts, [*starts[1:], len(counts)])
        return sum(penalty + sum(hits[a:b]) - sum(hits[a:b]) ** 2 / sum(counts[a:b]) for a, b in spans)

    for _ in range(150):
        counts = [draw.randint(1, 6) for _ in range(draw.randint(1, 8))]
        hits = [draw.choice([0, n, draw.randint(0, n)]) for n in counts]
        every = [[0, *c] for k in range(len(counts)) for c in combinations(range(1, len(counts)), k)]
        penalty = draw.choice([0.5, 1.0, 3.0])
        best = min(every, key=lambda s: (round(cost(counts, hits, s, penalty), 7), len(s), s))
        assert shifts.cut_into_periods(counts, hits, penalty) == best


def test_planted_shift_is_dated_to_the_month(spark):
    days = [dt.date(2024 + m // 12, m % 12 + 1, d) for m in range(24) for d in (3, 9, 20)]
    orders = [(1, day, int(day < dt.date(2025, 4, 1))) for day in days] + [(2, day, 1) for day in days] + [(2, None, 0)]
    found = shifts.delivery_periods(spark.createDataFrame(orders, "supplier_id long, order_date date, on_time_delivery int"))
    first = dt.date(2024, 1, 1)
    assert [tuple(r) for r in found.orderBy("supplier_id", "first_month").collect()] == [
        (1, first, dt.date(2025, 3, 1), 45, 1.0, None), (1, dt.date(2025, 4, 1), dt.date(2025, 12, 1), 27, 0.0, -1.0),
        (2, first, dt.date(2025, 12, 1), 72, 1.0, None),
    ]
