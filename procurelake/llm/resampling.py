"""Drawing documents that resemble a target text collection.

Importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling"): word runs are hashed into buckets, and a document weighs as much as its
buckets are more common in the target than in all documents. Gumbel noise on the weights
turns taking the highest scores into drawing without replacement.

A bucket is the CRC-32 of the run's bytes. CRC-32 is linear, so it is the exclusive or of
one table entry for each byte, chosen by the byte and its distance from the end, and of a
constant for the length. ``reduceat`` forms it for all runs at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.operators.ranking import total_above
from procurelake.sources.staging import Stages

#: Distances from the end that the table covers; longer runs fold in blocks of this size.
BLOCK = 64
_CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds by its distance from the end, and what ``BLOCK`` further bytes
    turn each byte of a checksum into."""
    byte = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    later = lambda crc: byte[crc & 255] ^ (crc >> 8)  # the same text with one zero byte behind it
    places = [byte]
    for _ in range(BLOCK - 1):
        places.append(later(places[-1]))
    moved = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(BLOCK):
        moved = later(moved)
    return np.stack(places), moved


def checksums(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``raw[start:end]`` for each of the spans, which hold a byte at least."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    places, moved = _tables()
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    left = np.repeat(lengths - 1, lengths) - within
    parts = places[left % BLOCK, raw[np.repeat(starts, lengths) + within]]
    blocks = (lengths - 1) // BLOCK  # whole blocks behind the first one
    if not blocks.any():
        found = np.bitwise_xor.reduceat(parts, firsts)
    else:
        heads = np.flatnonzero((within == 0) | (left % BLOCK == BLOCK - 1))
        folded = np.bitwise_xor.reduceat(parts, heads)
        at = np.cumsum(blocks + 1) - blocks - 1
        found = folded[at]
        open_spans = np.flatnonzero(blocks)
        step = 0
        while len(open_spans):
            step += 1
            crc = found[open_spans]
            shifted = moved[0, crc & 255] ^ moved[1, crc >> 8 & 255] ^ moved[2, crc >> 16 & 255] ^ moved[3, crc >> 24]
            found[open_spans] = shifted ^ folded[at[open_spans] + step]
            open_spans = open_spans[blocks[open_spans] > step]
    sizes, which = np.unique(lengths, return_inverse=True)
    return found ^ np.array([zlib.crc32(bytes(n)) for n in sizes.tolist()], dtype=np.uint32)[which]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each byte as it counts: A-Z in lower case, bytes outside words as 0."""
    table = np.zeros(256, dtype=np.uint8)
    for kept in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
        table[list(kept)] = list(kept)
    table[0x41:0x5B] = range(0x61, 0x7B)
    return table


def features(texts: list[str | None], width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the buckets of their runs of 1 to ``width`` words, the
    number of the text that each belongs to, and the number of words in each text."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(parts[-1]) + 1
        if size < _CHUNK and i + 1 < len(texts):
            continue
        raw = _letters()[np.frombuffer(b"\0".join(parts) + b"\0", dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(raw != 0, prepend=False))
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        owner = np.searchsorted(text_ends, edges[::2], side="right")
        # Words move together, with one space behind each.
        keep = raw != 0
        keep[edges[1::2]] = True
        raw = raw[keep]
        raw[raw == 0] = 32
        lengths = edges[1::2] - edges[::2]
        starts = np.cumsum(lengths + 1) - lengths - 1
        found, owners = [], []
        for n in range(1, width + 1):
            whole = owner[: len(owner) - n + 1] == owner[n - 1 :]
            first = np.flatnonzero(whole)
            found.append(checksums(raw, starts[first], starts[first + n - 1] + lengths[first + n - 1]) % np.uint32(buckets))
            owners.append(owner[first])
        yield np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(parts))
        parts, size = [], 0


def bucket_counts(texts: DataFrame, width: int = 2, buckets: int = 10_000, text: str = "text") -> DataFrame:
    """``bucket, n``: how many word runs of all texts fall into each bucket that has any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found, _, _ in features(batch.column(0).to_pylist(), width, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = texts.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, width: int = 2, buckets: int = 10_000) -> np.ndarray:
    """By bucket, in thousandths: the logarithm of its share in ``target`` over that in ``docs``.

    Each bucket counts one more than it has. ``buckets`` numbers reach the driver,
    however many rows there are.
    """
    sides = []
    for side in (docs, target):
        counts = [0] * buckets
        for row in bucket_counts(side, width, buckets).collect():
            counts[row.bucket] = row.n
        sides.append(counts)
    all_s, all_t = (sum(counts) + buckets for counts in sides)
    ratio = lambda s, t: float((t + 1) * all_s) / float((s + 1) * all_t)
    return np.array([int(1000 * log(ratio(s, t)) // 1) for s, t in zip(*sides)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, width: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_features, weight``, the floored mean gain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.zeros(0, dtype=np.int64)] for _ in range(3)]
            for found, owner, n_words in features(batch.column(1).to_pylist(), width, len(gains)):
                n = np.bincount(owner, minlength=len(n_words))
                # Sums of whole numbers stay exact in doubles up to 2**53.
                total = np.bincount(owner, gains[found], minlength=len(n_words)).astype(np.int64)
                for column, value in zip(columns, (n_words, n, total // np.maximum(n, 1))):
                    column.append(value)
            arrays = [pa.array(np.concatenate(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", "n_words", "n_features", "weight"])

    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a document in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    stages: Stages,
    percent: int = 10,
    least_words: int = 20,
    width: int = 2,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_features, weight, score, rank``.

    Draws ``percent`` of the documents that have ``least_words`` words or more; ``rank``
    counts the drawn ones from 1 and is NULL for all others. Words are runs of letters,
    digits and characters outside ASCII, with A-Z lower-cased. A text without words, or
    NULL, has weight 0. Equal scores go to the smaller id. Rows with the same id get the
    same noise and are drawn each for itself; a NULL id counts as an empty one and comes
    first among equal scores. Texts are read whole, however long. An empty ``target``
    gives weights that favour rare words. Other columns are ignored.
    """
    weighed = weigh(docs, bucket_gains(docs, target, width, buckets), width)
    scored = stages.store(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    enough = F.col("n_words") >= least_words
    usable = scored.where(enough)
    drawn = usable.count() * percent // 100
    # The noise spreads over thousands of values, none of which holds 1 in 2,000 rows.
    # Ranks are therefore sorted within one score at a time.
    above = total_above(usable, "score", F.count(F.lit(1))).where(F.col("above") < drawn).select("score", "above")
    placed = scored.join(stages.store(above), "score", "left").withColumn("high", enough & F.col("above").isNotNull())
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    high = placed.where("high").withColumn("place", place).withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    low = placed.where("not high").withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return high.select(*columns).unionByName(low.select(*columns))
