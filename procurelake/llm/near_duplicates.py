"""Near-duplicate documents by circulant MinHash.

One permutation places a shingle on a circle; a second one, shifted by one place for
each coordinate, ranks the places (Li and Li, "C-MinHash"). All coordinates of a
shingle are therefore one contiguous slice of a single table. Groups of coordinates
form bands; documents that share a band are candidates, and only pairs whose full
shingle sets agree are linked.

No step lists all pairs of a group. Texts with equal shingle sets count as one. Each
bucket first compares its members with one of them, which joins most groups of copies. The
texts of buckets that are still apart get a bit for each of their shingles, and a count of
those that no other such text has. The bucket is then compared with the member that has the
lowest share of its own shingles, the one in the middle. Of all other pairs only those are
listed that counts and bits allow to be linked: a bit that only one of two texts has is a
shingle that the other lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.expressions import bit_positions, has_bit
from procurelake.llm.hashing import mix, shingles, word_hashes
from procurelake.operators.components import connected_components
from procurelake.sources.staging import Stages

#: 32 bands of 6 coordinates miss a pair with similarity 0.85 once in 4 million
#: times, with 0.8 once in 17,000.
BANDS, ROWS = 32, 6
PLACES = 1 << 20

#: How often each bucket is compared with one of its members before pairs are listed.
LEADERS = 2
#: Numbers of 64 bits that hold a text's shingles; one more counts them.
BIT_WORDS = 24
ID_BITS = 1 << 22


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    first, second = (random.permutation(PLACES).astype(np.uint32) for _ in range(2))
    around = np.concatenate([second, second[: BANDS * ROWS - 1]])
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest rank of the set in each of the shifted permutations."""
    first, second = _permutations()
    places = first[(shingle_set % np.uint64(PLACES)).astype(np.int64)]
    parts = [second[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)]
    return np.minimum.reduce(parts)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            sizes, prints, bands, sketches = [], [], [], []
            for _, hashes, bounds in word_hashes(batch.column(1).to_pylist()):
                for a, b in zip(bounds[:-1], bounds[1:]):
                    found = shingles(hashes[a:b], width)
                    sizes.append(len(found))
                    if not len(found):
                        prints.append(None), bands.append(None), sketches.append(None)
                        continue
                    ranks = signature(found)
                    keys = salt
                    for column in ranks.reshape(BANDS, ROWS).T.astype(np.uint64):
                        keys = mix(keys * np.uint64(PLACES) + column)
                    prints.append(blake2b(found.tobytes(), digest_size=16).digest())
                    bands.append(keys.view(np.int64))
                    sketches.append(ranks.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["id", "n", "print", "bands", "sketch"],
            )

    return run


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in word_hashes(batch.column(1).to_pylist()):
                sets = [shingles(hashes[a:b], width) for a, b in zip(bounds[:-1], bounds[1:])]
                ids = np.repeat(batch.column(0).slice(first, len(sets)).to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], names=["id", "shingle"])

    return run


def _shingle_bits(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in word_hashes(batch.column(1).to_pylist()):
                bits = np.zeros((len(bounds) - 1, 64 * BIT_WORDS), dtype=bool)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    bits[i, shingles(hashes[a:b], width) % np.uint64(64 * BIT_WORDS)] = True
                numbers = np.column_stack([np.packbits(bits, axis=1).view(np.int64), bits.sum(axis=1)])
                rows = pa.array(list(numbers), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bits)), rows], names=["id", "bits"])

    return run


def _likely(least: float):
    """Keep pairs whose sketches don't rule out ``least``: five standard errors below."""
    k = BANDS * ROWS
    agree = k * (least - 5 * (least * (1 - least) / k) ** 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, k) for i in (2, 3))
            keep = pa.array((a == b).sum(axis=1) >= agree)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(keep)

    return run


def _linked(width: int, percent: int):
    """Keep pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                both = [t for pair in zip(part.column(2).to_pylist(), part.column(3).to_pylist()) for t in pair]
                sets = [shingles(h[a:b], width) for _, h, bounds in word_hashes(both) for a, b in zip(bounds[:-1], bounds[1:])]
                for x, y in zip(sets[::2], sets[1::2]):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame, stages: Stages, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked if their sets of ``width``-word shingles (A-Z lower-cased) have
    a Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    id that links lead to. A shorter text is one shingle; texts without words are linked
    with nothing. Ids are whole numbers. A NULL id gives a NULL component; its text takes
    no part in linking.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    sketches = stages.store(docs.mapInArrow(_sketches(width), "id long, n long, print binary, bands array<long>, sketch binary"))
    usable = sketches.where("id is not null and print is not null")
    classes = stages.store(usable.groupBy("print").agg(F.min("id").alias("id")))
    reps = stages.store(usable.join(classes.select("id"), "id", "left_semi").select("id", "n", "bands", "sketch").distinct())

    # Buckets with at least two different texts, and their members, at first without bits
    # and a count of shingles that no other member has.
    unknown = [F.lit(0).cast("long").alias("own"), F.lit(None).cast("array<long>").alias("bits")]
    rows = reps.select(F.explode("bands").alias("key"), "id", "n", *unknown)
    buckets = stages.store(rows.groupBy("key").count().where("count > 1").select("key"))
    members = stages.store(rows.join(buckets, "key"))
    stages.drop(buckets)

    def texts_of(ids: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
        marked = bit_positions(ids.select(place.alias("p")), ID_BITS)
        # The bits spare most other texts the way to the join.
        return docs.where(has_bit(marked, place)).join(ids, "id", "left_semi").dropDuplicates(["id"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of pairs ``a < b``, those linked: a check of the sketches, then of full sets."""
        side = lambda c: reps.select(F.col("id").alias(c), F.col("sketch").alias(f"s_{c}"))
        near = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "s_a", "s_b")
        near = stages.store(near.mapInArrow(_likely(percent / 100), "a long, b long"))
        texts = stages.store(texts_of(near.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
        full = near.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        links = stages.store(full.mapInArrow(_linked(width, percent), "a long, b long"))
        stages.drop(near, texts)
        return links

    def possible(a: str, b: str) -> Column:
        """Whether sizes, own shingles and bits leave enough for two texts to share."""
        n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
        bit = lambda side, i: F.get(F.col(f"{side}bits"), F.lit(i))
        # The last number counts the bits; those that both texts have are lacking in neither.
        both = sum(F.bit_count(bit(a, i).bitwiseAND(bit(b, i))) for i in range(BIT_WORDS))
        enough = lambda common: 100 * common >= percent * (n_a + n_b - common)
        by_count = enough(F.least(n_a - F.col(f"{a}own"), n_b - F.col(f"{b}own")))
        by_bits = enough(both + F.least(n_a - bit(a, BIT_WORDS), n_b - bit(b, BIT_WORDS)))
        return by_count & F.coalesce(by_bits, F.lit(True))

    def unjoined(groups: DataFrame) -> DataFrame:
        """Members of buckets in which not all belong to one group yet."""
        placed = stages.store(members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
        keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        apart = stages.store(placed.join(stages.store(keys.where("low < high").select("key")), "key"))
        stages.drop(placed)
        return apart

    def with_own_shingles(apart: DataFrame) -> DataFrame:
        texts = stages.store(texts_of(apart.select("id").distinct()).select("id", "text"))
        single = texts.mapInArrow(_shingle_rows(width), "id long, shingle long").groupBy("shingle")
        single = single.agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1")
        own = stages.store(single.groupBy("id").agg(F.count("*").alias("own")))
        bits = texts.mapInArrow(_shingle_bits(width), "id long, bits array<long>").join(own, "id", "left")
        bits = stages.store(bits.withColumn("own", F.coalesce("own", F.lit(0))))
        found = stages.store(apart.drop("own", "bits").join(bits, "id"))
        stages.drop(apart, texts, own, bits)
        return found

    links, left = None, members.withColumn("component", F.col("id"))
    for attempt in range(LEADERS):
        order = F.struct(F.col("own") / F.col("n"), F.xxhash64("id", F.lit(attempt)))
        leader = F.min_by(F.struct("id", "n", "own", "bits", "component"), order)
        pairs = left.join(stages.store(left.groupBy("key").agg(leader.alias("lead"))), "key")
        pairs = pairs.where((F.col("lead.component") != F.col("component")) & possible("", "lead."))
        more = confirmed(pairs.select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct())
        links = more if links is None else links.union(more)
        groups = stages.store(connected_components(links, stages))
        left = unjoined(groups)
        if attempt == 0:
            left = with_own_shingles(left)
            members = left.drop("component")

    # What is left: members of one bucket that no path joins yet, unless too many of their
    # shingles are their own. In every pair, one lies outside the bucket's largest group.
    largest = stages.store(left.groupBy("key").agg(F.mode("component", deterministic=True).alias("largest")))
    outside = F.col("component") != F.col("largest")
    open_ones = left.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")).join(largest, "key").withColumn("outside", outside)
    a, b = (open_ones.select("key", *(F.col(c).alias(f"{s}_{c}") for c in ("id", "n", "own", "bits", "component", "outside"))) for s in "ab")
    apart = (F.col("a_component") != F.col("b_component")) & (~F.col("b_outside") | (F.col("a_id") < F.col("b_id")))
    rest = a.where("a_outside").join(b, "key").where(apart & possible("a_", "b_"))
    rest = rest.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()
    more = confirmed(rest)
    found = connected_components(links.union(more), stages)
    found = classes.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    found = stages.store(found)
    stages.drop(left, reps, more, groups, classes)
    return sketches.select("id", "n", "print").join(found, "print", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
