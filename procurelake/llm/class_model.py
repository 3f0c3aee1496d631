"""A class-based bigram language model over the whole corpus (Brown et al., 1992).

Every word of the training texts has a class. To begin with, the most frequent words stand
for themselves and all others for their last letters. Exchange clustering moves each of
these units to the class that makes the corpus likeliest, until nothing moves. Then every
other word goes to the class in which its own neighbours are likeliest. A text's
probability is the chance of each class after the one before, times the chance of the word
in its class. Only words never seen in training take the class of their last letters.

The most frequent words' counts and classes are sent to the tasks; the others are looked
up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.hashing import BLANKS, Words, mix, word_tables
from procurelake.sources.staging import Stages

#: Units: 0 is the end of a text, then groups of words with the same last letters, then
#: the most frequent words.
ENDINGS, OWN, CLASSES = 511, 512, 64
UNITS = 1 + ENDINGS + OWN
#: Words whose counts and classes every task holds, 32 bytes each.
FREQUENT = 1 << 18
#: Counts that a task collects before it passes them on; summing them up takes about 60 bytes each.
HELD = 1_000_000
END = -1


def _endings(words: Words, ends: np.ndarray, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
    """1 to ENDINGS, from the last three bytes of each word, or of the chosen ones."""
    starts, ends = words.starts[chosen], ends[chosen]
    last = np.zeros(len(ends), dtype=np.int64)
    for back in (1, 2, 3):
        at = ends - back
        last = last * 257 + np.where(at >= starts, words.raw[at], 0) + 1
    return 1 + last * 2654435761 % 4294967291 % ENDINGS


def _word_ends(words: Words) -> np.ndarray:
    separates = np.zeros(256, dtype=bool)
    separates[list(BLANKS)] = True
    blank = np.flatnonzero(separates[words.raw])
    return blank[np.searchsorted(blank, words.starts)]


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, the first value of each further column but the last, and its sum."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    first = order[begins]
    return keys[begins], *(c[first] for c in columns[:-1]), np.add.reduceat(columns[-1][order], begins)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, texts = [], 0, 0

    def flush() -> pa.RecordBatch:
        found = _sum_by_key(*(np.concatenate(c) for c in zip(*held)))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(found[0].view(np.int64)), pa.array(found[1].astype(np.int32)), pa.array(found[2])], names=["word", "ending", "n"])

    for batch in batches:
        texts += batch.num_rows
        for words in word_tables(batch.column(0).to_pylist()):
            part = _sum_by_key(words.hashes, _endings(words, _word_ends(words)), np.ones(len(words.hashes), np.int64))
            held.append(part)
            size += len(part[0])
            if size > HELD:
                yield flush()
                size = 0
    if held:
        yield flush()
    yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([0], pa.int32()), pa.array([texts])], names=["word", "ending", "n"])


@dataclass(frozen=True)
class ClassModel:
    words: np.ndarray  # hashes of the most frequent words, sorted
    counts: np.ndarray
    own: np.ndarray  # the unit of such a word, or 0 if its ending stands for it
    tokens: int
    vocabulary: int
    texts: int
    classes: np.ndarray | None = None  # by unit
    word_classes: np.ndarray | None = None  # by frequent word
    transitions: np.ndarray | None = None  # log10 chance of the column after the row
    totals: np.ndarray | None = None  # log10 of a class's tokens and words

    @cached_property
    def _begins(self) -> tuple[np.ndarray, int]:
        """Where the frequent words with the same first 20 bits begin, and how many there are at most."""
        sizes = np.bincount((self.words >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        return np.cumsum(sizes) - sizes, int(sizes.max())

    @cached_property
    def count_logs(self) -> np.ndarray:
        return np.log10(self.counts + 1.0)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the frequent ones, and whether it is one; others have any place."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        # Hashes are spread evenly, so this takes fewer steps than a binary search.
        begins, most = self._begins
        at = np.minimum(begins[(hashes >> np.uint64(44)).astype(np.int64)], len(self.words) - 1)
        for _ in range(most - 1):
            at += self.words[at] < hashes
            np.minimum(at, len(self.words) - 1, out=at)
        return at, self.words[at] == hashes

    def units(self, words: Words, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        """The unit of each word, from its place among the frequent ones."""
        own = np.where(known, self.own[at], 0) if len(self.words) else np.zeros(len(at), np.int64)
        other = np.flatnonzero(own == 0)
        own[other] = _endings(words, _word_ends(words), other)
        return own


def _with_ends(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The units with a 0 after each text."""
    return np.insert(units, bounds[1:], 0)


def exchange_clustering(pairs: np.ndarray, classes: int = CLASSES, passes: int = 12) -> np.ndarray:
    """The class of each unit from counts of neighbours; unit 0 keeps class 0 for itself."""
    log = lambda n: n * np.log(np.maximum(n, 1))
    count = pairs.sum(axis=0)
    order = np.argsort(-count[1:], kind="stable") + 1
    member = np.zeros(len(pairs), dtype=np.int64)
    member[order] = 1 + np.arange(len(order)) % (classes - 1)
    one = np.eye(classes)[member]
    table = one.T @ pairs @ one
    size = one.T @ count
    for _ in range(passes):
        moved = 0
        for u in order[count[order] > 0]:
            old, self_pairs = member[u], pairs[u, u]
            after = np.bincount(member, pairs[u], classes)
            before = np.bincount(member, pairs[:, u], classes)
            after[old] -= self_pairs
            before[old] -= self_pairs
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            size[old] -= count[u]
            now = log(table)
            gain = (log(table + after) - now).sum(axis=1) + (log(table + before[:, None]) - now).sum(axis=0)
            own, mid = np.diag(table), np.diag(now)
            gain += log(own + after + before + self_pairs) - log(own + after) - log(own + before) + mid
            gain -= 2 * (log(size + count[u]) - log(size))
            gain[0] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            size[new] += count[u]
            member[u] = new
            moved += new != old
        if not moved:
            break
    return member


def _count_contexts(model: ClassModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each word without a unit of its own has each class before it and, from CLASSES on, after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            _, word, context, n = _sum_by_key(*(np.concatenate(c) for c in zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(context.astype(np.int32)), pa.array(n)], names=["word", "context", "n"])

        for batch in batches:
            for words in word_tables(batch.column(0).to_pylist()):
                units = model.units(words, *model.find(words.hashes))
                path = _with_ends(units, words.bounds)
                other = units <= ENDINGS
                # The last place is an end, so the first word has an end before it too.
                at, classes = np.flatnonzero(path)[other], model.classes[path]
                context = np.concatenate([classes[at - 1], CLASSES + classes[at + 1]]) if len(at) else at
                word = np.tile(words.hashes[other], 2)
                part = _sum_by_key(mix(word + context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), word, context.astype(np.uint8), np.ones(len(word), np.int64))
                held.append(part)
                size += len(part[0])
                if size > HELD:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    return run


def _best_classes(table: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The class in which a word's neighbours are likeliest, from counts of class pairs."""
    size = table.sum(axis=1)
    near = np.log(table + 0.1) - np.log(size + 0.1 * CLASSES)
    follow = np.log(table.T + 0.1) - np.log(size + 0.1 * CLASSES)
    chances = np.concatenate([near, follow])
    chances[:, size == 0] = chances[:, 0] = -1e9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).flatten()
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(1)).to_numpy())
            key = row * 2 * CLASSES + found.field(0).to_numpy()
            seen = np.bincount(key, found.field(1).to_numpy(), batch.num_rows * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            best = (seen @ chances).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(seen[:, :CLASSES].sum(axis=1).astype(np.int64)), pa.array(best)], names=["word", "n", "class"])

    return run


def _classified(docs: DataFrame, model: ClassModel, vocabulary: DataFrame, stages: Stages) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, counted, classes, found``.

    ``classes`` has a byte for each word and the end; ``found`` has the place, class and
    count of the words that the tasks do not hold.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            columns, paths, rare, places = [[] for _ in range(3)], [], [], []
            for words in word_tables(batch.column(2).to_pylist()):
                at, known = model.find(words.hashes)
                a, b = words.bounds[:-1], words.bounds[1:]
                classes = model.classes[model.units(words, at, known)]
                counted = np.zeros(len(at))
                if len(model.words):
                    classes = np.where(known, model.word_classes[at], classes)
                    counted = np.where(known, model.count_logs[at], 0)
                path = _with_ends(classes, words.bounds).astype(np.uint8).tobytes()
                seen = np.append(0, np.cumsum(counted))
                n_seen = np.append(0, np.cumsum(known))
                columns[0].append(b - a + 1)
                columns[1].append(n_seen[b] - n_seen[a] + (model.texts > 0))
                columns[2].append(seen[b] - seen[a] + np.log10(model.texts + 1))
                unknown = np.flatnonzero(~known)
                hashes, cuts = words.hashes[unknown].view(np.int64), np.searchsorted(unknown, words.bounds)
                for i, (x, y) in enumerate(zip(a, b)):
                    paths.append(path[x + i : y + i + 1])
                    rare.append(hashes[cuts[i] : cuts[i + 1]])
                    places.append(unknown[cuts[i] : cuts[i + 1]] - x)
            arrays = [np.concatenate(c) for c in columns] if batch.num_rows else [np.zeros(0)] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, arrays), pa.array(paths, pa.binary()), pa.array(rare, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                names=["row", "doc_id", "n_tokens", "n_known", "counted", "classes", "rare", "places"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, n_known long, counted double, classes binary, rare array<long>, places array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string")).mapInArrow(run, schema)
    rows = stages.store(rows)
    rare = rows.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("places").alias("place")))).toDF("row", "word", "place")
    found = rare.join(vocabulary, "word").groupBy("row").agg(F.collect_list(F.struct("place", "class", "n")).alias("found"))
    return rows.drop("rare", "places").join(found, "row", "left").drop("row")


def _paths(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All classes of a batch of ``_classified``, where texts begin, and row and count of each word looked up."""
    classes = np.frombuffer(bytearray(b"".join(batch.column("classes").to_pylist())), dtype=np.uint8)
    begins = np.append(0, np.cumsum(batch.column("n_tokens").to_numpy()))
    found = batch.column("found")
    row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(found), 0).to_numpy())
    place, own, n = (found.flatten().field(i).to_numpy() for i in range(3))
    classes[begins[row] + place] = own
    return classes.astype(np.int64), begins, row, n


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(CLASSES * CLASSES, dtype=np.int64)
    for batch in batches:
        classes = _paths(batch)[0]
        # Each text ends with class 0, which is also what comes before the first.
        table += np.bincount(np.append(0, classes)[:-1] * CLASSES + classes, minlength=len(table))
    found = np.flatnonzero(table)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(table[found])], names=["pair", "n"])


def _table(found: pa.Table, size: int) -> np.ndarray:
    pairs = np.zeros(size * size)
    pairs[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return pairs.reshape(size, size)


def fit(texts: DataFrame, stages: Stages) -> tuple[ClassModel, DataFrame]:
    """The model of all ``texts`` (column ``text``), and its vocabulary.

    The vocabulary has ``word, n, class`` of all words but the OWN most frequent ones, which
    the model holds.
    """
    texts = texts.select(F.col("text").cast("string"))
    counts = texts.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))
    counts = stages.store(counts.where("n > 0"))
    top = counts.where(f"word <> {END}").orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    top = [top.column(i).to_numpy().copy() for i in range(3)]
    own = np.where(np.arange(len(top[0])) < OWN, np.arange(len(top[0])) + 1 + ENDINGS, 0)
    order = np.argsort(top[0].view(np.uint64))
    sizes = counts.groupBy("ending").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    texts_seen = sum(r.n for r in sizes if r.ending == 0)
    model = ClassModel(top[0].view(np.uint64)[order], top[2][order], own[order], sum(r.n for r in sizes), sum(r.words for r in sizes), texts_seen)
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(UNITS * UNITS, dtype=np.int64)
        for batch in batches:
            for words in word_tables(batch.column(0).to_pylist()):
                units = _with_ends(sent.value.units(words, *sent.value.find(words.hashes)), words.bounds)
                table += np.bincount(np.append(0, units[:-1]) * UNITS + units, minlength=len(table))
        found = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(table[found])], names=["pair", "n"])

    pairs = _table(texts.mapInArrow(neighbours, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow(), UNITS)
    classes = exchange_clustering(pairs)
    one = np.eye(CLASSES)[classes]
    model = replace(model, classes=classes)

    contexts = texts.mapInArrow(_count_contexts(model), "word long, context int, n long").repartition("word")
    contexts = contexts.groupBy("word", "context").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("found"))
    vocabulary = stages.store(contexts.mapInArrow(_best_classes(one.T @ pairs @ one), "word long, n long, class int"))
    held = vocabulary.orderBy(F.desc("n"), "word").limit(max(FREQUENT - OWN, 0)).select("word", "class").toArrow()
    word_classes = classes[model.own]
    word_classes[np.searchsorted(model.words, held.column(0).to_numpy().view(np.uint64))] = held.column(1).to_numpy()
    model = replace(model, word_classes=word_classes)

    rows = _classified(texts.withColumn("doc_id", F.lit(0)), model, vocabulary, stages)
    table = _table(rows.mapInArrow(_count_transitions, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow(), CLASSES)
    words_of = np.bincount(classes[own[own > 0]], minlength=CLASSES)
    words_of[0] += texts_seen > 0
    for r in vocabulary.groupBy("class").count().collect():
        words_of[r["class"]] += r["count"]
    totals = np.log10(table.sum(axis=0) + words_of + 1)
    table += 0.1
    return replace(model, transitions=np.log10(table / table.sum(axis=1, keepdims=True)), totals=totals), vocabulary


def score(docs: DataFrame, model: ClassModel, vocabulary: DataFrame, stages: Stages) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that
    of single words with add-one smoothing. Words never seen share one place in their
    class. NULL and empty texts consist of their end.
    """
    transitions, totals = model.transitions, model.totals
    every = float(np.log10(model.tokens + model.vocabulary + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, begins, row, n = _paths(batch)
            path = np.append(0, np.cumsum(transitions[np.append(0, classes)[:-1], classes] - totals[classes]))
            n_tokens = batch.column("n_tokens").to_numpy()
            counted = batch.column("counted").to_numpy() + np.bincount(row, np.log10(n + 1.0), batch.num_rows)
            n_known = batch.column("n_known").to_numpy() + np.bincount(row, minlength=batch.num_rows)
            arrays = n_tokens, n_known, counted - n_tokens * every, counted + path[begins[1:]] - path[begins[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, arrays)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _classified(docs, model, vocabulary, stages).mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
