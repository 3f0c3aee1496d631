"""The segment-join similarity search finds exactly the pairs an all-pairs
Levenshtein comparison finds, at several thresholds."""

from __future__ import annotations

import random

import pytest

from procurelake.operators.similarity import similar_pairs


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _words(rng: random.Random, n: int) -> list[str]:
    base = ["".join(rng.choice("abcd ") for _ in range(rng.randint(1, 16))) for _ in range(n)]
    # near copies: one edit away from a base word
    near = []
    for w in base[: n // 2]:
        pos = rng.randrange(len(w))
        near.append(w[:pos] + rng.choice("abcdx") + w[pos + 1 :])
    return sorted(set(base + near))


@pytest.mark.parametrize("threshold", [85, 70, 50])
def test_similar_pairs_equal_all_pairs(spark, threshold):
    rng = random.Random(threshold)
    rare = _words(rng, 60)
    frequent = _words(rng, 30)
    expected = {
        (a, b)
        for a in rare
        for b in frequent
        if 100.0 * (1.0 - _lev(a, b) / max(len(a), len(b))) > threshold
    }
    got = similar_pairs(
        spark.createDataFrame([(v,) for v in rare], "value string"),
        spark.createDataFrame([(v,) for v in frequent], "ref string"),
        threshold,
    )
    assert {(r.value, r.ref) for r in got.collect()} == expected
    assert expected, "the sample should contain similar pairs"
