"""Finding and collapsing stretches of text that repeat with a short period.

A suffix automaton of the words holds every string of words; its suffix links form a tree.
Appending a word means going from the new prefix up to the root (the *access* of a link-cut
tree) and colouring that path with the place of the word. Each segment of equal old colour
holds strings that last ended there. If the distance between that end and the new one is no
longer than the segment's longest string, the text repeats with that distance: a square.
Each square is extended to both sides as far as its period goes.

Most text has no such place, so word hashes first pick the stretches that could.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.hashing import Words, mix, word_tables

#: A run counts from this many words and this many periods on.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Any string of so many words inside a run has a copy one period away in the same run.
_GRAM = LEAST_WORDS - 1


class _Paths:
    """The suffix-link tree, cut into paths that were coloured together.

    Every path is a splay tree by depth; its root knows the colour and the path above.
    Node 0 stands for nothing, so automaton states are shifted by one.
    """

    def __init__(self, links: list[int], lengths: list[int]):
        self.up = [0, *(link + 1 for link in links)]
        self.length = [0, *lengths]
        self.left, self.right = [0] * len(self.up), [0] * len(self.up)
        self.colour = [-1] * len(self.up)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        if left[p] == x:
            left[p], right[x] = right[x], p
            up[left[p]] = p
        else:
            right[p], left[x] = left[x], p
            up[right[p]] = p
        up[p], up[x] = x, g
        self.colour[x] = self.colour[p]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)

    def access(self, node: int, end: int) -> list[int]:
        """Colour the path from the root to ``node`` with ``end``; return the periods of
        the squares that end there."""
        periods = []
        x, below = node + 1, 0
        while x:
            self._splay(x)
            before = self.colour[x]
            if before >= 0 and end - before <= self.length[x]:
                periods.append(end - before)
            self.colour[self.right[x]] = before  # the deeper rest keeps its colour
            self.right[x] = below
            x, below = self.up[x], x
        self._splay(node + 1)
        self.colour[node + 1] = end
        return periods


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest strings of all states, and the state of each prefix."""
    links, lengths, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(links)
        links.append(0), lengths.append(lengths[last] + 1), steps.append({})
        p = last
        while p >= 0 and word not in steps[p]:
            steps[p][word] = state
            p = links[p]
        if p >= 0:
            q = steps[p][word]
            if lengths[q] > lengths[p] + 1:
                copy = len(links)
                links.append(links[q]), lengths.append(lengths[p] + 1), steps.append(dict(steps[q]))
                links[q] = copy
                while p >= 0 and steps[p].get(word) == q:
                    steps[p][word] = copy
                    p = links[p]
                q = copy
            links[state] = q
        last = state
        prefixes.append(state)
    return links, lengths, prefixes


def runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs of a sequence, by start and period.

    A run is a longest stretch with this smallest period, at least ``LEAST_WORDS`` and
    ``LEAST_PERIODS`` periods long.
    """
    numbers: dict = {}
    words = [numbers.setdefault(w, len(numbers)) for w in words]
    links, lengths, prefixes = _automaton(words)
    paths = _Paths(links, lengths)
    seen: dict[int, int] = {}  # for each period, where its last run stops
    found: dict[tuple[int, int], int] = {}
    for end, node in enumerate(prefixes):
        for period in paths.access(node, end):
            if seen.get(period, 0) > end:
                continue
            start, stop = end - 2 * period + 1, end + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            seen[period] = stop
            found[start, stop] = min(period, found.get((start, stop), period))
    return sorted((a, b - a, p) for (a, b), p in found.items() if b - a >= max(LEAST_WORDS, LEAST_PERIODS * p))


def candidates(table: Words) -> np.ndarray:
    """First word and end of the stretches that could hold a run, in words of ``table``.

    Inside a run, the same words follow at most a quarter of the run away. Stretches whose
    copies lie further apart than a quarter of their own length therefore hold none.
    """
    n = len(table.hashes) - _GRAM + 1
    if n < 2:
        return np.zeros((0, 2), dtype=np.int64)
    text = np.repeat(np.arange(len(table.bounds) - 1), np.diff(table.bounds))
    grams = text[:n].astype(np.uint64)
    for i in range(_GRAM):
        grams = mix(grams * np.uint64(3) + table.hashes[i : i + n])
    order = np.argsort(grams, kind="stable")
    same = (grams[order[1:]] == grams[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    apart = np.where(same, np.diff(order), n)
    nearest = np.full(n, n)
    nearest[order[1:]] = apart
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], apart)
    usable = (nearest < n) & (text[:n] == text[_GRAM - 1 :])
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], usable, [False]]).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        # Stretches of neighbouring texts may touch; cut them there.
        cuts = table.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        cuts = cuts[usable[cuts] & usable[cuts - 1]]
        begins, ends = np.sort(np.append(begins, cuts)), np.sort(np.append(ends, cuts))
        room = np.zeros(n, dtype=np.int64)
        inside = np.flatnonzero(usable)
        room[inside] = np.repeat(ends - begins + _GRAM - 1, ends - begins)
        fits = usable & (LEAST_PERIODS * nearest <= room)
        if (fits == usable).all():
            return np.stack([begins, ends + _GRAM - 1], axis=1)
        usable = fits


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for table in word_tables(texts):
            places = candidates(table)
            owner = np.searchsorted(table.bounds, places[:, 0], side="right") - 1
            stretches: dict[int, list] = {}
            for i, (a, b) in zip(owner.tolist(), places.tolist()):
                stretches.setdefault(i, []).append((a - int(table.bounds[i]), b - int(table.bounds[i])))
            count = len(table.bounds) - 1
            found, kept = [], []
            for i in range(count):
                words = (texts[table.first + i] or "").encode().split()
                here = [(a + s, n, p) for a, b in stretches.get(i, ()) for s, n, p in runs(words[a:b])]
                found.append([dict(zip(("start", "length", "period"), run)) for run in here])
                if here:
                    drop = np.zeros(len(words), dtype=bool)
                    for start, length, period in here:
                        drop[start + period : start + length] = True
                    words = [w for w, gone in zip(words, drop.tolist()) if not gone]
                kept.append(b" ".join(words).decode())
            ids = batch.column(0).slice(table.first, count)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, kind), pa.array(kept, pa.string())], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, runs, collapsed``.

    ``runs`` lists ``start, length, period`` in words between blanks, counted from 0, by
    start and period. ``collapsed`` is the text without the words that some run contains
    after its first period, with one space between words. NULL and blank texts have no runs
    and an empty ``collapsed``. Rows are independent: repeated rows and NULL ids stay, and
    other columns are ignored. Whole texts are searched however long they are; the memory
    of a task grows with the longest repetitive stretch in one text.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest(runs: F.Column) -> F.Column:
    """The run with the most periods; of equal ones the first, then the shortest period."""
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: (
        F.when(more(a, b) != 0, F.signum(more(a, b)))
        .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(a["period"] - b["period"]))
        .cast("int")
    )
    return F.get(F.array_sort(runs, order), F.lit(0))
