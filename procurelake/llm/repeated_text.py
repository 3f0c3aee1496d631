"""Removing passages that occur earlier in the corpus, exact to the byte.

Only places that could repeat are compared. Every string of ``LENGTH`` bytes contains an
anchor: a short run whose hash is the smallest around it, so equal strings choose equal
anchors. Anchors meet by a shuffle together with a hash of all text around them. Where that
is equal too, the later place repeats the earlier one as a whole. Where only the anchor is
equal, the text around it goes into a suffix array, which finds the repeated part.

The suffix array is built in two stages: suffixes smaller than their successor are sorted
directly; a scan over the buckets of first bytes puts all others in their place. Neighbours
that share ``LENGTH`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.hashing import mix, powers
from procurelake.sources.staging import Stages

LENGTH = 100
RUN = 32
BEFORE = LENGTH - RUN  # most bytes of a repeated string before its anchor
_CHUNK = 1 << 19
_BLOCK = 1 << 19


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1001, 1257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of texts: number of the text, place, bytes before and after, and hashes of anchor and all."""
    ends = np.cumsum([len(p) for p in parts])
    raw = np.frombuffer(b"".join(parts), dtype=np.uint8)
    nothing = np.zeros(0, dtype=np.int64)
    if len(raw) < LENGTH:
        return (nothing,) * 4 + (nothing.astype(np.uint64),) * 2
    up, down = powers(max(2 * _CHUNK, 1 << len(raw).bit_length()))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[raw] * up[: len(raw)], out=total[1:])
    runs = mix((total[RUN:] - total[:-RUN]) * down[: len(raw) - RUN + 1])
    rank = (runs >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    least = _slide(rank, BEFORE + 1, np.minimum)  # by the start of each string of LENGTH bytes
    for end in ends[:-1]:  # strings that cross from one text into the next don't count
        least[max(end - LENGTH + 1, 0) : end] = 0
    edge = np.zeros(BEFORE, dtype=np.uint32)
    chosen = np.flatnonzero(rank == _slide(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum))
    text = np.searchsorted(ends, chosen, side="right")
    start = np.concatenate([[0], ends])[text]
    before = np.minimum(chosen - start, BEFORE)
    after = np.minimum(ends[text] - chosen, LENGTH)
    a, b = chosen - before, chosen + after
    around = mix((total[b] - total[a]) * down[a] + (before * 256 + after).astype(np.uint64))
    return text, chosen - start, before, after, runs[chosen], around


def suffix_array(data: np.ndarray, depth: int = LENGTH, wanted: np.ndarray | None = None) -> np.ndarray:
    """Suffixes in the order of at least their first ``depth`` bytes.

    All of them, or at least those that start at ``wanted``.
    """
    n = len(data)
    changes = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    nearest = changes[np.searchsorted(changes, np.arange(n))]
    following = np.append(data[1:], 0).astype(np.int16)
    following[-1] = -1
    rising = following[nearest] > data[nearest]

    # First stage: sort the suffixes that are smaller than their successor, eight bytes
    # at a time, as long as some are equal.
    direct = np.flatnonzero(rising)
    if wanted is not None:
        # Each suffix is placed by the next directly sorted one; the others serve nobody.
        needed = np.unique(np.searchsorted(direct, wanted))
        direct = direct[needed[needed < len(direct)]]
    padded = np.append(data, np.zeros(depth + 16, dtype=np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    key = lambda at: np.ascontiguousarray(words[at]).view(">u8").ravel().astype(np.uint64)
    first = key(direct)
    order = np.argsort(first, kind="stable")
    direct, first = direct[order], first[order]
    group = np.cumsum(np.append(True, first[1:] != first[:-1])) if len(direct) else direct
    for offset in range(8, depth, 8):
        same = np.append(False, group[1:] == group[:-1]) if len(direct) else np.zeros(0, bool)
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        value = key(direct[tied] + offset)
        order = np.lexsort((value, group[tied]))
        direct[tied] = direct[tied][order]
        value = value[order]
        fresh = np.ones(len(direct), dtype=bool)
        fresh[1:] = group[1:] != group[:-1]
        fresh[tied[1:]] |= value[1:] != value[:-1]
        group = np.cumsum(fresh)

    # Second stage: whatever is placed puts the larger suffix before it in its bucket.
    heads = np.searchsorted(data[direct], np.arange(257)) if len(direct) else np.zeros(257, int)
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    done = []
    for c in range(256):
        placed = []
        now = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, dtype=np.int64)
        while len(now):
            placed.append(now)
            now = now[now > 0] - 1
            now = now[data[now] == c]
        placed.append(direct[heads[c] : heads[c + 1]])
        bucket = np.concatenate(placed)
        done.append(bucket)
        larger = bucket[bucket > 0] - 1
        larger = larger[data[larger] > c]
        if len(larger):
            order = np.argsort(data[larger], kind="stable")
            larger = larger[order]
            cuts = np.flatnonzero(np.diff(data[larger])) + 1
            for part in np.split(larger, cuts):
                waiting[data[part[0]]].append(part)
    return np.concatenate(done)


def repeats(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of LENGTH bytes in ``texts`` that start earlier too: their document and place."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_array(data, LENGTH, np.flatnonzero(np.repeat(sizes, sizes) - within >= LENGTH))
    order = order[sizes[owner[order]] - within[order] >= LENGTH]
    rows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    alike = np.zeros(len(order), dtype=bool)
    # Neighbours are compared as a whole only where their last eight bytes agree.
    ends = np.lib.stride_tricks.sliding_window_view(data, 8)[order + LENGTH - 8].view(np.uint64).ravel()
    close = np.flatnonzero(ends[1:] == ends[:-1]) + 1
    for i in range(0, len(close), 16384):
        at = close[i : i + 16384]
        alike[at] = (rows[order[at]] == rows[order[at - 1]]).all(axis=1)
    group = np.cumsum(~alike)
    doc, place = docs[owner[order]], starts[owner[order]] + within[order]
    order = np.lexsort((place, doc, group))
    doc, place, group = doc[order], place[order], group[order]
    # The first of each group stays, also where two contexts show the same place.
    first = np.append(True, group[1:] != group[:-1]) if len(group) else np.zeros(0, bool)
    head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(group) else np.zeros(0, int)
    later = (doc != doc[head]) | (place != place[head])
    return doc[later], place[later]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
        first, size = 0, 0
        for i, t in enumerate(texts):
            size += len(t)
            if size < _CHUNK and i + 1 < len(texts):
                continue
            text, place, before, after, run, around = anchors(texts[first : i + 1])
            columns = [run.view(np.int64), around.view(np.int64), ids[first + text].astype(np.int64), place << 16 | before << 8 | after]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "around", "doc", "place"])
            first, size = i + 1, 0


def _compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted. Passes on later places of equal surroundings as ``whole``, and the
    first place of each surroundings of one anchor if there are several."""
    names = ["run", "around", "doc", "place"]
    held = None

    def out(rows: np.ndarray, whole: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[2]), pa.array(rows[3]), pa.array(np.full(rows.shape[1], whole))], names=["run", "doc", "place", "whole"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(n).to_numpy() for n in names])
        if held is None:
            held, shared = np.full((4, 1), 0), False
            held[0] = ~rows[0, 0]
        rows = np.concatenate([held, rows], axis=1)
        new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        yield out(rows[:, ~new], True)
        rows = rows[:, new]
        same = np.append(shared, rows[0, 1:] == rows[0, :-1])
        several = same | np.append(same[1:], False)
        held, shared = rows[:, -1:], bool(same[-1])
        yield out(rows[:, :-1][:, several[:-1]], False)
    if held is not None and shared:
        yield out(held, False)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, docs, starts, parts = [], [], [], []
        for doc, text, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
            raw = text.encode()
            for f in found:
                at, before, after = f["place"] >> 16, f["place"] >> 8 & 255, f["place"] & 255
                runs.append(f["run"]), docs.append(doc), starts.append(at - before), parts.append(raw[at - before : at + after])
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())], names=["run", "doc", "start", "text"])


def _compare_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; those of one anchor are compared together."""

    def found(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        doc, start = repeats(table.column(3).to_pylist(), table.column(1).to_numpy(), table.column(2).to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + LENGTH)], names=["doc", "start", "stop"])

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size > _BLOCK:
            runs = batch.column(0).to_numpy()
            cut = int(np.searchsorted(runs, held[-1].column(0)[-1].as_py(), side="right"))
            if cut < len(runs):
                yield found([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield found(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[], [], [], []]
        for text, starts, stops in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            raw = (text or "").encode()
            kept, spans, at = [], [], 0
            for a, b in sorted(zip(starts or (), stops or ())):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], b)
                else:
                    spans.append([a, b])
            for a, b in spans:
                kept.append(raw[at:a])
                at = b
            kept = b"".join([*kept, raw[at:]])
            for column, value in zip(columns, (kept, len(raw), len(raw) - len(kept), len(spans))):
                column.append(value)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def _later_strings(around: DataFrame, stages: Stages) -> DataFrame:
    """Strings of LENGTH bytes in the surroundings that start earlier too, found by their own hash."""
    offsets = F.sequence(F.lit(0), F.octet_length("text") - LENGTH)
    each = around.where(F.octet_length("text") >= LENGTH).select("doc", "start", "text", F.explode(offsets).alias("i"))
    string = F.substring("text", F.col("i") + 1, F.lit(LENGTH))
    hashes = [F.xxhash64(F.lit(seed), string).alias(name) for seed, name in enumerate("ab")]
    strings = stages.store(each.select("doc", (F.col("start") + F.col("i")).alias("start"), *hashes))
    place = F.struct("doc", "start")
    copies = strings.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(stages.store(copies), ["a", "b"]).where(place != F.col("first"))
    return later.select("doc", "start", (F.col("start") + LENGTH).alias("stop"))


def remove_repeats(docs: DataFrame, stages: Stages, most: int = 20_000) -> DataFrame:
    """Per document: ``doc_id, kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans``.

    A byte goes if a string of LENGTH bytes around it also starts earlier: in a document
    with a smaller id, or before it in the same one. Ids are whole numbers; each names one
    document. NULL texts are empty.

    The different surroundings of one anchor are compared in one suffix array. An anchor
    with more than ``most`` of them, such as one in a line that a large part of the corpus
    has, is spread over all tasks by the strings around it, with the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.where("doc_id is not null").mapInArrow(_find_anchors, "run long, around long, doc long, place long")
    found = found.repartition("run").sortWithinPartitions("run", "around", "doc", "place")
    found = stages.store(found.mapInArrow(_compare_anchors, "run long, doc long, place long, whole boolean"))
    at, before, after = F.expr("place >> 16"), F.expr("(place >> 8) & 255"), F.expr("place & 255")
    whole = found.where("whole").select("doc", (at - before).alias("start"), (at + after).alias("stop"))
    edges = found.where("not whole").select("run", "doc", "place")

    def surroundings(edges: DataFrame) -> DataFrame:
        places = edges.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("run", "place")).alias("found"))
        near = docs.join(places, "doc_id").select("doc_id", "text", "found")
        return near.mapInArrow(_surroundings, "run long, doc long, start long, text binary")

    hot = stages.store(edges.groupBy("run").count().where(F.col("count") > most).select("run"))
    if not hot.isEmpty():
        whole = whole.union(_later_strings(surroundings(edges.join(hot, "run", "left_semi")), stages))
        edges = edges.join(hot, "run", "left_anti")
    around = surroundings(edges).repartition("run").sortWithinPartitions("run")
    parts = around.mapInArrow(_compare_text, "doc long, start long, stop long")
    spans = whole.where(f"stop - start >= {LENGTH}").union(parts).groupBy(F.col("doc").alias("doc_id"))
    spans = stages.store(spans.agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))
    stages.drop(found)
    joined = docs.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "stops")
    return joined.mapInArrow(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
