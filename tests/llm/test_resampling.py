"""Importance resampling against plain Python, and its checksums against zlib."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np

from procurelake.llm import jobs, resampling
from procurelake.sources.staging import Stages


def word_runs(text: str | None, width: int) -> tuple[int, list[int]]:
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [" ".join(words[i : i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in found]


def plain(docs: list, target: list, width: int, percent: int = 10) -> list[tuple]:
    s, t = (Counter(b for text in side for b in word_runs(text, width)[1]) for side in ([d for _, d in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: floor(1000 * log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows, usable = [], []
    for doc_id, text in docs:
        n_words, found = word_runs(text, width)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score))
        if n_words >= 20:
            usable.append((-score, doc_id))
    drawn = sorted(usable)[: percent * len(usable) // 100]
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(drawn)}
    return sorted((*row, ranks.get(row[0])) for row in rows)


def test_checksums_of_spans_of_any_length():
    draw = np.random.default_rng(1)
    raw = draw.integers(0, 256, 50_000).astype(np.uint8)
    starts = draw.integers(0, 40_000, 300)
    ends = starts + np.concatenate([np.arange(1, 200), draw.integers(1, 10_000, 101)])
    expected = [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert resampling.checksums(raw, starts, ends).tolist() == expected


def test_equals_plain_python_with_odd_rows(spark):
    draw = random.Random(5)
    words = ["Red", "GREEN", "blå", "x1", "東京", "it's", "a-b", "ÄB", "w" * 300]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (403, "Red " * 200_000), (404, "Q" * 100_000)]
    target = ["red red x1", None, "東京 it"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' as rank", "1 as n_words")
    for width in (1, 3):
        found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), Stages(spark, "t"), width=width)
        assert sorted(tuple(r) for r in found.collect()) == plain(docs, target, width)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, "one " * 30)] * 6 + [(None, "two " * 30)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(docs, docs.limit(0), Stages(spark, "t"), percent=50).collect()
    assert len(found) == 10 and sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4, 5]
    assert resampling.resample(docs.limit(0), docs, Stages(spark, "t")).count() == 0


def test_job_equals_plain_python(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("text").collect()]
    assert sorted(tuple(r) for r in jobs.resampled_documents(spark, small_dir).collect()) == plain(docs, target, 1)
