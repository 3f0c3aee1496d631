"""Finding passwords, keys and tokens left in texts.

Three patterns find secrets that are named or have a known shape. Everything else that could
be one, which is any longer run of key characters with letters and digits, goes through a
small convolutional network over its characters and those around it.

The network learns from labelled findings: what the patterns find in a sample of the
documents and what else could be a secret there, and credentials and harmless look-alikes
drawn at random, put between the words of those documents. A part of the findings is held
back. On it, scores are turned into probabilities, and of the thresholds that find the wanted
share of secrets the one with the fewest errors is taken.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "learned")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

#: Shortest run of key characters that the network judges.
LEAST_LENGTH = 12
#: Characters that it sees on either side, and that one filter spans.
CONTEXT, SPAN = 24, 5
FILTERS = 16
_CHUNK = 1 << 20
_PIECE, _BLOCK = 1 << 12, 1 << 16
_KEY_CHARACTERS = (string.ascii_letters + string.digits + "+/_.=-").encode()


def _byte_tables() -> tuple[np.ndarray, ...]:
    """Which bytes are key characters, digits and letters; and each byte's symbol."""
    inside, digit, letter = (np.zeros(256, dtype=bool) for _ in range(3))
    inside[list(_KEY_CHARACTERS)] = True
    digit[list(string.digits.encode())] = True
    letter[list(string.ascii_letters.encode())] = True
    symbol = np.full(256, 96, dtype=np.uint8)  # everything outside ASCII
    symbol[:128] = np.clip(np.arange(128) - 31, 1, 95)
    symbol[0] = 0
    return inside, digit, letter, symbol


_INSIDE, _DIGIT, _LETTER, _SYMBOL = _byte_tables()


@dataclass(frozen=True)
class Finding:
    """A possible secret with the text on both sides of it."""

    before: str
    value: str
    after: str
    secret: bool


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, kept apart by zeros, and where each one starts."""
    gap = bytes(CONTEXT + SPAN)
    starts = np.cumsum([len(gap)] + [len(t) + len(gap) for t in texts])[:-1]
    return np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8), starts


def _candidates(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of key characters that hold a letter and a digit."""
    edges = np.flatnonzero(np.diff(_INSIDE[raw], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    some = ends - starts >= LEAST_LENGTH
    starts, ends = starts[some], ends[some]
    has = lambda table: np.maximum.reduceat(table[raw], np.stack([starts, ends], axis=1).ravel())[::2] if len(starts) else some[:0]
    some = has(_DIGIT) & has(_LETTER)
    return starts[some], ends[some]


class Network:
    """Filters over characters, the strongest answer of each before, in and behind the
    candidate, and a weighted sum of these answers."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.2, (SPAN, 97, FILTERS)).astype(np.float32)
        self.out = draw.normal(0, 0.2, 3 * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _answers(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filters at all places of the segments, and the places."""
        firsts = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)
        total = self.filters[0][symbols[places - SPAN // 2]]
        for k in range(1, SPAN):
            total += self.filters[k][symbols[places + k - SPAN // 2]]
        return total, places

    @staticmethod
    def _segments(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        side = np.full(len(starts), CONTEXT)
        return np.stack([starts - CONTEXT, starts, ends], axis=1).ravel(), np.stack([side, ends - starts, side], axis=1).ravel()

    def logits(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One number for each candidate, whatever its length; long ones go in pieces."""
        begin, length = self._segments(starts, ends)
        pieces = -(-length // _PIECE)
        owner = np.repeat(np.arange(len(begin)), pieces)
        step = _PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        begin, length = begin[owner] + step, np.minimum(length[owner] - step, _PIECE)
        symbols = _SYMBOL[raw]
        best = np.zeros((3 * len(starts), FILTERS), dtype=np.float32)
        block = np.cumsum(length) // _BLOCK
        for part in np.split(np.arange(len(begin)), np.flatnonzero(np.diff(block)) + 1):
            if len(part):
                answers, _ = self._answers(symbols, begin[part], length[part])
                np.maximum.at(best, owner[part], np.maximum.reduceat(answers, np.cumsum(length[part]) - length[part]))
        return best.reshape(-1, 3 * FILTERS) @ self.out + self.bias

    def probabilities(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.logits(raw, starts, ends) + self.shift)))

    def gradients(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss for the filters, the sum's weights and its bias."""
        begin, length = self._segments(starts, ends)
        answers, places = self._answers(symbols, begin, length)
        firsts = np.cumsum(length) - length
        best = np.maximum.reduceat(answers, firsts)
        at = np.where(answers == np.repeat(best, length, axis=0), places[:, None], len(symbols))
        at = np.minimum.reduceat(at, firsts)
        active = np.maximum(best, 0).reshape(len(starts), -1)
        wrong = (1 / (1 + np.exp(-(active @ self.out + self.bias))) - wanted) / len(wanted)
        back = (wrong[:, None] * self.out * (active > 0)).reshape(-1, FILTERS)
        slope = np.zeros_like(self.filters)
        which = np.arange(FILTERS)
        for k in range(SPAN):
            cell = symbols[at + k - SPAN // 2].astype(np.int64) * FILTERS + which
            slope[k] = np.bincount(cell.ravel(), back.ravel(), 97 * FILTERS).reshape(97, FILTERS)
        return [slope, active.T @ wrong, wrong.sum(keepdims=True)]


def _drawn_findings(contexts: list[tuple[str, str]], count: int, seed: int) -> list[Finding]:
    """Random credentials and harmless look-alikes, half of each."""
    draw = random.Random(seed)
    text = lambda alphabet, least, most: "".join(draw.choices(alphabet, k=draw.randint(least, most)))
    lower, digits, mixed = string.ascii_lowercase, string.digits, string.ascii_letters + string.digits
    number = lambda most: str(draw.randrange(most))
    word = lambda: text("aeiou", 1, 1).join(draw.choices(["b", "st", "r", "n", "l", "ch", "m", "t"], k=draw.randint(2, 5)))
    credentials = [
        lambda: text(string.hexdigits[:16], 16, 64),
        lambda: text(mixed, 16, 64),
        lambda: text(mixed + "+/", 20, 86) + "==",
        lambda: text(mixed + "-_", 20, 64),
        lambda: text(string.ascii_uppercase + digits, 16, 40),
        lambda: draw.choice(["sk_live_", "ghp_", "xoxb-", "AIza", "eyJ", "pk-"]) + text(mixed, 16, 48),
    ]
    harmless = [
        lambda: f"{word()}.{word()}{number(99)}.{word()}.com",
        lambda: f"{word()}-{word()}-{word()}-{number(2100)}",
        lambda: f"{word()}_{word()}_{number(99)}.{draw.choice(['txt', 'html', 'py', 'jpg'])}",
        lambda: f"/{word()}/{word()}{number(9)}/{word()}/{word()}.{word()}",
        lambda: f"20{number(90)}-0{number(9)}-1{number(9)}T1{number(9)}.{number(59)}.{number(59)}Z",
        lambda: f"{word().title()}{word().title()}{word().title()}{number(999)}",
        lambda: f"v{number(9)}.{number(30)}.{number(99)}-{word()}.{number(9)}",
        lambda: word() * 2 + number(9999) + word(),
        lambda: "=" * draw.randint(5, 30) + word() + number(9) + "-" * draw.randint(5, 30),
    ]
    found = []
    for i in range(count):
        before, after = draw.choice(contexts) if contexts else ("", "")
        if draw.random() < 0.3:
            before += draw.choice(["key: ", "pwd=", "Bearer ", "login ", 'auth = "', "credential "])
        made = draw.choice(harmless if i % 2 else credentials)()
        found.append(Finding(before, made, after, i % 2 == 0))
    return found


def _rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of what the patterns find."""
    found = []
    low = text.lower()
    if any(name in low for name in ("passw", "secret", "token", "api")):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found


def _hex_spans(text: str) -> list[tuple[int, int, int]]:
    return [(*m.span(), 2) for m in HEX.finditer(text) if len(m[0]) >= LEAST_HEX]


def _scan(texts: list[str | None]) -> Iterator[tuple]:
    """For some texts at a time: number of the first, the texts, their rule spans, all in
    one array with each one's start, and the candidates."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode())
        size += len(parts[-1])
        if size < _CHUNK and i + 1 < len(texts):
            continue
        raw, begins = _joined(parts)
        edges = np.flatnonzero(np.diff(_INSIDE[raw], prepend=False))
        long = edges[::2][edges[1::2] - edges[::2] >= LEAST_HEX]
        long = set((np.searchsorted(begins, long, side="right") - 1).tolist())
        here = [t or "" for t in texts[first : i + 1]]
        rules = [_rule_spans(t) + (_hex_spans(t) if n in long else []) for n, t in enumerate(here)]
        yield first, here, rules, raw, begins, *_candidates(raw)
        first, parts, size = i + 1, [], 0


def _characters(text: str, places: np.ndarray) -> np.ndarray:
    """Places in the UTF-8 bytes as places in the text."""
    if len(text) == (raw := np.frombuffer(text.encode(), dtype=np.uint8)).size:
        return places
    return np.append(0, np.cumsum((raw & 0xC0) != 0x80))[places]


def _by_text(begins: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: list[str]) -> Iterator[tuple]:
    """For each text with candidates: its number, theirs, and their places in the text."""
    owner = np.searchsorted(begins, starts, side="right") - 1
    for n in np.unique(owner).tolist():
        mine = np.flatnonzero(owner == n)
        yield n, mine, _characters(texts[n], starts[mine] - begins[n]), _characters(texts[n], ends[mine] - begins[n])


def _apart(rules: list[tuple[int, int, int]], from_: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Which places overlap none of the rule spans."""
    known = sorted((a, b) for a, b, _ in rules)
    # How far the rule spans that start before a place's end reach.
    reach = np.maximum.accumulate(np.array([0] + [b for _, b in known]))
    return reach[np.searchsorted([a for a, _ in known], to)] <= from_


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, texts, rules, _, begins, starts, ends in _scan(batch.column(0).to_pylist()):
            for n, _, from_, to in _by_text(begins, starts, ends, texts):
                for a, b, free in zip(from_.tolist(), to.tolist(), _apart(rules[n], from_, to).tolist()):
                    # Training needs no more of a value than its first characters.
                    rows.append((texts[n][max(a - CONTEXT, 0) : a], texts[n][a : min(b, a + 256)], texts[n][b : b + CONTEXT], not free))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.string()] * 3 + [pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["before", "value", "after", "secret"])


def labelled_findings(docs: DataFrame, sample: int, most: int) -> list[Finding]:
    """At most ``most`` findings from about ``sample`` documents, chosen by their id."""
    share = min(1.0, sample / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select(F.col("text").cast("string"))
    found = chosen.mapInArrow(_findings, "before string, value string, after string, secret boolean").distinct()
    return [Finding(*row) for row in found.orderBy(F.xxhash64("before", "value"), "before", "value", "after").limit(most).collect()]


def fit(docs: DataFrame, sample: int = 20_000, most: int = 4_000, least_recall: float = 0.95, seed: int = 1) -> Network:
    """A network trained on labelled findings of about ``sample`` documents.

    At most ``most`` findings come from documents and as many are drawn at random; a quarter
    of all is held back to calibrate the scores and to set the threshold.
    """
    real = labelled_findings(docs, sample, most)
    contexts = [(f.before, f.after) for f in real if not f.secret]
    found = real + _drawn_findings(contexts, most, seed)
    random.Random(seed).shuffle(found)
    parts = [tuple(t.encode() for t in (f.before, f.value, f.after)) for f in found]
    raw, begins = _joined([b"".join(p) for p in parts])
    starts = begins + np.array([len(p[0]) for p in parts])
    ends = starts + np.array([len(p[1]) for p in parts])
    secret = np.array([f.secret for f in found], dtype=np.float32)

    network, held = Network(seed), len(found) // 4
    symbols = _SYMBOL[raw]
    weights = [network.filters, network.out, network.bias]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, step = np.random.default_rng(seed), 0
    for _ in range(12):
        for part in np.array_split(held + draw.permutation(len(found) - held), (len(found) - held) // 128):
            step += 1
            for w, g, m, v in zip(weights, network.gradients(symbols, starts[part], ends[part], secret[part]), speed, size):
                m += 0.1 * (g - m)  # Adam
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    score, truth = network.logits(raw, starts[:held], ends[:held]).astype(float), secret[:held] == 1
    # Platt's scaling: a logistic regression of slightly smoothed labels, by Newton's method.
    smooth = np.where(truth, 1 - 1 / (truth.sum() + 2), 1 / ((~truth).sum() + 2))
    inputs = np.stack([score, np.ones(held)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(network.scale * score + network.shift)))
        change = np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + 1e-6 * np.eye(2), inputs @ (p - smooth))
        network.scale, network.shift = network.scale - change[0], network.shift - change[1]
        if abs(change).max() < 1e-6:
            break
    # Halfway below each score: of the cuts that find enough secrets, the one with fewest errors.
    levels = np.unique(score)
    cuts = np.append(levels[0] - 1, (levels[1:] + levels[:-1]) / 2)
    found_share = 1 - np.searchsorted(np.sort(score[truth]), cuts) / truth.sum()
    false_share = 1 - np.searchsorted(np.sort(score[~truth]), cuts) / (~truth).sum()
    cut = cuts[np.argmin(np.where(found_share >= least_recall, false_share - found_share, 2))]
    network.threshold = float(1 / (1 + np.exp(-(network.scale * cut + network.shift))))
    return network


def find_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """Per row of ``docs``: ``doc_id, spans``, with ``kind, start, end, score`` of each span.

    Places count characters from 0; ``end`` is behind the last one. Spans come by start,
    then in the order of ``KINDS``. ``learned`` ones overlap no other and have the
    network's probability as ``score``; it is NULL for the others. NULL and empty texts have
    no spans. Texts and candidates count whole, however long. Repeated rows and NULL ids
    stay; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, rules, raw, begins, starts, ends in _scan(batch.column(1).to_pylist()):
                spans = [[(a, k, b, None) for a, b, k in r] for r in rules]
                scores = network.probabilities(raw, starts, ends)
                likely = scores >= network.threshold
                starts, ends, scores = starts[likely], ends[likely], scores[likely]
                for n, mine, from_, to in _by_text(begins, starts, ends, texts):
                    free = _apart(rules[n], from_, to)
                    spans[n] += [(int(a), 3, int(b), float(s)) for a, b, s in zip(from_[free], to[free], scores[mine][free])]
                rows = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in sorted(r)] for r in spans]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(rows, kind)], names=["doc_id", "spans"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_kind}, spans array<struct<kind: string, start: long, end: long, score: double>>")
