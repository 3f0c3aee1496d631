"""Toxicity scores learned from document labels, with the sentence to blame.

A document is toxic if any of its sentences is. Each sentence gets a probability from
its words and word beginnings, and noisy-or joins them: a text is clean only if every
sentence is. Training on document labels therefore learns which sentences make a text
toxic, though no sentence was ever labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.hashing import Words, word_tables

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
ENDS = b".!?\n"
PREFIX = 4
BUCKETS = 1 << 18


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: two feature numbers and the number of its sentence in the group."""
    is_end = np.zeros(256, dtype=np.int32)
    is_end[list(ENDS)] = 1
    numbers = np.cumsum(is_end[words.raw])[words.starts]
    place = lambda hashes: (hashes % np.uint64(BUCKETS // 2)).astype(np.int32)
    return place(words.hashes), place(words.prefixes) + BUCKETS // 2, numbers


def _chance(odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -odds))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_odds(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each sentence with words, and the index of its first word."""
        whole, start, numbers = _sentences(words)
        firsts = np.flatnonzero(np.diff(numbers, prepend=-1))
        value = self.weights[whole] + self.weights[start]
        return (np.add.reduceat(value, firsts) if len(firsts) else value) + self.bias, firsts


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, sentences = [], []
        for words in word_tables(batch.column(1).to_pylist(), SEPARATORS, PREFIX):
            whole, start, numbers = _sentences(words)
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                features.append(np.stack([whole[a:b], start[a:b]], axis=1).tobytes())
                sentences.append((numbers[a:b] - (numbers[a] if b > a else 0)).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary()), pa.array(sentences, pa.binary())], names=["toxic", "features", "sentences"])


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = 4000, steps: int = 250) -> ToxicityModel:
    """Learn from labelled documents (``labels``: ``doc_id``, ``toxic``).

    At most ``rows_per_label`` toxic and as many clean documents are used, chosen by a hash
    of the id, and weighted so that the share of toxic ones stays as it was. Without toxic
    rows every score is close to 0.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    pick = lambda t: labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(pick(0).union(pick(1))), "doc_id").select("toxic", "text")
    rows = sample.mapInArrow(_training_rows, "toxic int, features binary, sentences binary").collect()
    return _fit_rows(sorted(tuple(r) for r in rows if r.features), totals, steps)


def _fit_rows(rows: list[tuple], totals: dict[int, int], steps: int, rate: float = 0.1, damping: float = 1e-4, ridge: float = 1e-5) -> ToxicityModel:
    """Adam over the noisy-or likelihood.

    A document's log-chance of being clean is minus the sum of softplus over its sentences.
    ``damping`` keeps words of few documents from moving as fast as frequent ones.
    """
    if not rows:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), -20.0)
    toxic = np.array([r[0] for r in rows], dtype=float)
    features = np.concatenate([np.frombuffer(r[1], np.int32) for r in rows])
    firsts, owner = [], []
    offset = 0
    for i, (_, _, sentences) in enumerate(rows):
        starts = np.flatnonzero(np.diff(np.frombuffer(sentences, np.int32), prepend=-1))
        firsts.append(starts + offset)
        owner.append(np.full(len(starts), i))
        offset += len(sentences) // 4
    firsts, owner = np.concatenate(firsts), np.concatenate(owner)
    lengths = np.diff(np.append(firsts, offset))
    used, features = np.unique(features, return_inverse=True)
    # Only features that occur in toxic documents far more or less often than chance allows
    # take part (a likelihood ratio test, stricter the more features there are).
    document = np.repeat(np.repeat(np.arange(len(rows)), np.bincount(owner, lengths, len(rows)).astype(int)), 2)
    inside = np.unique(document * len(used) + features)
    seen = [np.bincount((inside % len(used))[toxic[inside // len(used)] == t], minlength=len(used)) for t in (0, 1)]
    expected = [(seen[0] + seen[1]) * (toxic == t).mean() for t in (0, 1)]
    surprise = sum(2 * s * np.log(np.maximum(s, 1) / np.maximum(e, 1e-9)) for s, e in zip(seen, expected))
    telling = surprise > 2 * np.log(len(used) + 1)
    sentence = np.repeat(np.arange(len(firsts)), 2 * lengths)[telling[features]]
    features = (np.cumsum(telling) - 1)[features[telling[features]]]
    used = used[telling]
    values = np.append(np.zeros(len(used)), -5.0)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    weight = np.array([totals.get(t, 0) / max((toxic == t).sum(), 1) for t in (0, 1)])[toxic.astype(int)]
    weight /= weight.sum()
    for step in range(1, steps + 1):
        odds = np.bincount(sentence, values[features], len(firsts)) + values[-1]
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, odds), len(rows)))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0) * weight
        slope = pull[owner] * _chance(odds)
        gradient = np.append(np.bincount(features, slope[sentence], len(used)) + ridge * values[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + damping)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = values[:-1]
    return ToxicityModel(weights, float(values[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, worst_sentence, worst_score`` for every row of ``docs``.

    Scores are probabilities. Texts without words, NULL ones too, score 0 and have no
    worst sentence.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            scores, worst, worst_scores = [], [], []
            for words in word_tables(batch.column(1).to_pylist(), SEPARATORS, PREFIX):
                odds, firsts = model.sentence_odds(words)
                risk = np.append(0, np.cumsum(np.logaddexp(0, odds.astype(float))))
                for a, b in zip(*(np.searchsorted(firsts, x) for x in (words.bounds[:-1], words.bounds[1:]))):
                    scores.append(float(-np.expm1(risk[a] - risk[b])))
                    if a == b:
                        worst.append(None), worst_scores.append(None)
                        continue
                    top = a + int(odds[a:b].argmax())
                    begin = words.starts[firsts[top]]
                    stop = words.starts[firsts[top + 1]] if top + 1 < b else len(words.raw)
                    ends = np.flatnonzero(np.isin(words.raw[begin:stop], list(ENDS)))
                    stop = begin + ends[0] + 1 if len(ends) else stop
                    worst.append(words.raw[begin:stop].tobytes().decode("utf-8", "replace").rstrip("\n"))
                    worst_scores.append(float(_chance(odds[top])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(worst, pa.string()), pa.array(worst_scores, pa.float64())],
                names=["doc_id", "score", "worst_sentence", "worst_score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double, worst_sentence string, worst_score double")
