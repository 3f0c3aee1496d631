"""Quality filtering by a learned decision list.

Text statistics of labelled documents train an ordered list of rules. Each rule
is a conjunction of thresholds. Sequential covering grows a rule condition by
condition until it covers almost only bad documents, prunes it on rows held back
from growing, removes the rows it covers, and starts the next rule. The finished
list is a plain ``CASE WHEN`` expression, so scoring a corpus needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.expressions import BLANK, let, words

SYMBOLS = "#*$%&|<>"

#: What rules may test, computed from the counts of ``text_statistics``.
FEATURES = {
    "symbol_share": lambda: F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
    "repeat_share": lambda: F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)),
    "dup_lines": lambda: F.col("n_dup_lines").cast("double"),
    "word_length": lambda: F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)),
    "words": lambda: F.col("n_words").cast("double"),
}


def _repeated_words(ws: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice."""
    hashes = F.when(
        F.size(ws) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.xxhash64(ws[i], ws[i + 1], ws[i + 2])),
    )

    def covered(ordered: Column) -> Column:
        def again(entry: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(ordered, j)["h"] == entry["h"], F.lit(False))
            return same(i - 1) | same(i + 1)

        starts = F.transform(F.filter(ordered, again), lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2))
        return F.size(F.array_distinct(F.flatten(starts)))

    def count(hs: Column) -> Column:
        ordered = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hs)) < F.size(hs), let(ordered, covered))

    return F.coalesce(let(hashes, count), F.lit(0)).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long).

    Columns of these names are replaced. NULL and empty texts count 0 throughout.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in names))
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumns({"_words": words(F.col(text), BLANK), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_words")),
            }
        )
        .drop("_words", "_lines")
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; the first that holds rejects the document."""

    rules: tuple[tuple[Condition, ...], ...]

    def rejecting_rule(self) -> Column:
        """The text of the first rule that holds, else NULL."""
        found = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            holds = reduce(Column.__and__, (c.column() for c in rule))
            found = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(found)
        return found


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, cuts: dict[str, np.ndarray]) -> Condition | None:
    """The condition with the highest information gain on these rows, if any gains."""
    information = lambda b, n: np.log2((b + 1) / (n + 2))
    best, gain = None, 1e-9
    for feature, edges in cuts.items():
        order = np.argsort(values[feature], kind="stable")
        below = np.searchsorted(values[feature][order], edges, side="right")
        bad_below = np.concatenate([[0], np.cumsum(bad[order])])[below]
        for above, b, n in ((False, bad_below, below), (True, bad.sum() - bad_below, len(bad) - below)):
            gains = b * (information(b, n) - information(bad.sum(), len(bad)))
            if len(gains) and gains.max() > gain:
                # Of equal cuts, the one that rejects least: it is kindest to good rows.
                ties = np.flatnonzero(gains == gains.max())
                best, gain = Condition(feature, above, float(edges[ties[-1 if above else 0]])), gains.max()
    return best


def learn_decision_list(
    labelled: DataFrame,
    max_rows: int = 20_000,
    bins: int = 64,
    max_rules: int = 8,
    max_conditions: int = 4,
    least_precision: float = 0.95,
) -> DecisionList:
    """Learn which statistics mark the rows whose ``bad`` is 1.

    ``labelled`` has the columns of ``text_statistics`` and ``bad`` (0 or 1). At most
    ``max_rows`` rows, six numbers each, are fitted on the driver. Every third row is held
    back for pruning. A rule must reach ``least_precision`` there, so that good documents
    are kept. An empty table, or one without bad rows, gives an empty list.
    """
    rows = labelled.where("bad is not null").select("bad", *(f().alias(n) for n, f in FEATURES.items())).limit(max_rows)
    data = np.array(sorted(map(tuple, rows.collect())), dtype=float).reshape(-1, 1 + len(FEATURES))
    bad, values = data[:, 0].astype(int), dict(zip(FEATURES, data[:, 1:].T))
    held = np.arange(len(bad)) % 3 == 0
    steps = np.arange(1, bins) / bins
    cuts = {n: np.unique(np.quantile(v, steps)) if len(v) else v for n, v in values.items()}
    # Most values may be zero; cuts among the different values reach the rest.
    cuts = {n: np.union1d(c, np.quantile(np.unique(values[n]), steps)) if len(c) else c for n, c in cuts.items()}
    left = np.ones(len(bad), dtype=bool)

    def holds(rule: list[Condition]) -> np.ndarray:
        tests = (values[c.feature] > c.threshold if c.above else values[c.feature] <= c.threshold for c in rule)
        return reduce(np.logical_and, tests, left)

    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            covered = holds(rule) & ~held
            condition = _best_condition({n: v[covered] for n, v in values.items()}, bad[covered], cuts)
            if condition is None:
                break
            rule.append(condition)
        # Drop last conditions while that is no worse on the rows held back.
        tests = [(bad[holds(rule[:n]) & held], n) for n in range(1, len(rule) + 1)]
        scores = [((2 * b.sum() - len(b)) / (len(b) + 1), -n) for b, n in tests]
        if not scores:
            break
        kept = rule[: -max(scores)[1]]
        found = bad[holds(kept) & held]
        if not found.sum() or found.mean() < least_precision:
            break
        rules.append(tuple(kept))
        left &= ~holds(kept)
    return DecisionList(tuple(rules))


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Statistics and ``bad`` of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The sample is chosen
    by a hash of the id and is small enough to broadcast (two numbers a row).
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", (1 - F.col("quality")).alias("bad"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "bad")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return text_statistics(texts)


def judge(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the statistics, ``rejected_by`` (the rule, or NULL) to every document."""
    return text_statistics(docs).withColumn("rejected_by", rules.rejecting_rule())


def keep_good(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows and columns of ``docs`` that no rule rejects."""
    # Spark would copy the statistics into a plain filter once for each use, and compute
    # them again for every word. It keeps them apart if the filter also needs a row number.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), "text")
    judged = judge(whole, rules).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("rejected_by is null and _row >= 0").select("_doc.*")
