"""URL filtering: prefix rules, then exact list membership by a Bloom filter cascade.

A Bloom filter of the listed keys also accepts some keys that are not listed. The
next level encodes exactly those, found by testing every key of the corpus; the
level after it encodes listed keys that level wrongly accepts, and so on until no
error is left. Over the keys it was built for, the cascade answers exactly, and
it is a few kilobytes of bits inside an ordinary column expression: judging
the corpus needs no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.expressions import bit_positions, has_bit, lower_ascii
from procurelake.sources.staging import Stages


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` with its subdomains, below ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return host & F.startswith("path", F.lit(self.path))


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``, both empty without ``://``."""
    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    part = lambda i: F.regexp_extract(address, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i)
    return pages.withColumns({"host": lower_ascii(part(1)), "path": part(2)})


def domains(host: Column) -> Column:
    """A host and each domain above it: ``a.b.c`` gives ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def marked_sites(pages: DataFrame, marks: tuple[str, ...], url: str = "url") -> DataFrame:
    """The sites among the pages' hosts whose own name has one of ``marks`` as a part.

    One column, ``key``: ``www.casino-win.example`` gives ``casino-win.example`` for the mark
    ``casino``. Parts of a name are separated by hyphens. Each site is listed once.
    """
    hosts = with_host_and_path(pages.select(F.col(f"`{url}`").alias("url"))).select("host").distinct()
    name = lambda site: F.split(F.substring_index(site, ".", 1), "-")
    marked = F.filter(domains(F.col("host")), lambda site: F.arrays_overlap(name(site), F.array(*map(F.lit, marks))))
    return hosts.select(F.explode(marked).alias("key")).distinct()


class ListTooLong(ValueError):
    """The listed keys need more bits than an expression may carry."""


@dataclass(frozen=True)
class Level:
    bits: int
    hashes: int
    array: Column | None = None

    def positions(self, key: Column, salt: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(salt), F.lit(j)), F.lit(self.bits)) for j in range(self.hashes)]


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``universe``.

    Both tables have one column, ``key``; repeated and NULL keys don't matter.
    ``listed`` keys outside ``universe`` are left out. All levels together may
    take ``max_bytes``, about a byte and a half for each listed key plus some for
    the first false positives; a longer list raises ListTooLong, as the bits
    travel in every task's expression.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, stages: Stages, max_bytes: int = 8 << 20):
        self.levels: list[Level] = []
        keys = universe.where("key is not null").select("key").distinct()
        marks = listed.where("key is not null").select("key", F.lit(True).alias("listed")).distinct()
        keys = stages.store(keys.join(marks, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")))
        inside, outside = keys.where("listed"), keys.where("not listed")
        n, others = inside.count(), outside.count()
        used = 0
        while n:
            # The first level lets through about as many keys as are listed; later
            # ones halve what is left.
            rate = min(0.5, max(n / (others + 1), 1e-6)) if not self.levels else 0.5
            hashes = max(1, round(-math.log2(rate)))
            bits = 64 * math.ceil((n * hashes / math.log(2) + 1) / 64)
            used += bits // 8
            if used > max_bytes:
                raise ListTooLong(f"the list needs more than {max_bytes} bytes of filter")
            salt = len(self.levels)
            position = F.explode(F.array(*Level(bits, hashes).positions(F.col("key"), salt)))
            array = bit_positions(inside.select(position.alias("p")), bits)
            self.levels.append(Level(bits, hashes, array))
            inside, outside = outside.where(self._accepts(salt, F.col("key"))), inside
            n, others = inside.count(), n

    def _accepts(self, i: int, key: Column) -> Column:
        level = self.levels[i]
        return reduce(Column.__and__, (has_bit(level.array, p) for p in level.positions(key, i)))

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for the keys of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self._accepts(i, key), answer).otherwise(F.lit(i % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...], blocked: DataFrame, stages: Stages, url: str = "url", max_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. Where none fits, a page is blocked if its
    host or a domain above it is in ``blocked`` (column ``key``). A list that needs more
    than ``max_bytes`` of filter is joined to the hosts instead, with the same result.
    NULL URLs have an empty host and are allowed; repeated rows are judged each.
    """
    located = with_host_and_path(pages.drop("host", "path", "rule", "verdict", "_listed"), url)
    keys = located.select("host").distinct().select("host", F.explode(domains(F.col("host"))).alias("key"))
    try:
        cascade = FilterCascade(blocked, keys, stages, max_bytes)
        located = located.withColumn("_listed", F.exists(domains(F.col("host")), cascade.contains))
    except ListTooLong:
        # Stored first: the pages of a hot host are then split when they are joined.
        hosts = stages.store(keys.join(blocked.select("key"), "key", "left_semi").select(F.col("host").alias("_host")).distinct())
        joined = located.join(hosts, F.col("host") == F.col("_host"), "left")
        located = joined.withColumn("_listed", F.col("_host").isNotNull()).drop("_host")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(r.fits(), r.host + r.path).otherwise(rule)
        verdict = F.when(r.fits(), r.verdict).otherwise(verdict)
    verdict = F.coalesce(verdict, F.when(F.col("_listed"), "block").otherwise("allow"))
    return located.withColumns({"rule": rule, "verdict": verdict}).drop("_listed")
