"""Runs of repeated words against a search through all periods."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from procurelake.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period; of equal stretches the smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                continue
            if i - start >= max(6, 4 * period):
                found.setdefault((start, i), period)
            start = i - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def some_texts() -> list[str]:
    draw = random.Random(3)
    texts = []
    for _ in range(400):
        words = [draw.choice("abcDdé"[: draw.choice([2, 3, 6])]) for _ in range(draw.randrange(70))]
        if words and draw.random() < 0.5:
            a, p = draw.randrange(len(words)), draw.randrange(1, 9)
            words = [w if i < a + p else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    return texts


def test_runs_and_kept_words_equal_a_plain_search(spark):
    texts = some_texts()
    found = periodic_runs.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        words = texts[row.doc_id].split()
        expected = all_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        gone = {i for start, n, p in expected for i in range(start + p, start + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "go " * 7), (4, "x " * 5), (4, "x " * 5), (5, "A a " * 4), (6, "ab " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = {(r.doc_id, len(r.runs), r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    assert found == {(1, 0, ""), (2, 0, ""), (3, 0, ""), (None, 1, "go"), (4, 0, "x x x x x"), (5, 1, "A a"), (6, 1, "ab")}
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    runs = "array(named_struct('start', 0L, 'length', 9L, 'period', 2L), named_struct('start', 9L, 'length', 18L, 'period', 4L), named_struct('start', 30L, 'length', 9L, 'period', 2L))"
    row = spark.range(1).select(periodic_runs.strongest(F.expr(runs)).alias("best"), periodic_runs.strongest(F.expr(f"slice({runs}, 1, 0)")).alias("none")).first()
    assert tuple(row.best) == (0, 9, 2) and row.none is None
