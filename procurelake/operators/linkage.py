"""Companies that are registered more than once under different spellings.

Probabilistic record linkage (Fellegi and Sunter). Records that agree in two of their
telling values are compared field by field. Expectation-maximisation then learns from all
comparisons how often records of one company agree in each field; the values' frequencies
and pairs that only chance brings together show how often others do. A pair is linked if it is more likely one
company than two, and links are followed to groups.

Each record is compared with one record per pair of values, so the work grows with the
records, not with the square of a city or of a value that many share.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.countries import resolve_country_code
from procurelake.functions.phones import normalize_phone
from procurelake.functions.text import normalize_email, normalize_text
from procurelake.operators.components import connected_components
from procurelake.sources.staging import Stages

FIELDS = ("name", "city", "country", "phone", "email", "contact")
#: Fields in which a near miss counts as agreement of a lesser degree.
SPELLED = ("name", "city")
MISSING, DIFFERENT, SIMILAR, EQUAL = -1, 0, 1, 2

#: Shorter numbers, country code included, are placeholders.
SHORTEST_PHONE = 9
PLACEHOLDERS = ("na", "nan", "none", "null", "unknown")


def _person(column: str) -> Column:
    """A name without case and accents; other scripts stay. Placeholders are NULL."""
    name = F.lower(F.coalesce(normalize_text(column), F.trim(column)))
    letters = F.regexp_replace(name, r"[^\p{L}]", "")
    return F.when((F.length(letters) > 1) & ~letters.isin(*PLACEHOLDERS), letters)


def comparable(suppliers: DataFrame, record_id: str) -> DataFrame:
    """``id`` and the fields in a form in which case, accents and punctuation don't count."""
    located = resolve_country_code(suppliers, "country", "_region")
    phone = normalize_phone("phone_number", "_region")
    squeezed = lambda c: F.nullif(F.regexp_replace(F.lower(normalize_text(c)), "[^a-z0-9]", ""), F.lit(""))
    return located.select(
        F.col(record_id).alias("id"),
        squeezed("supplier_name").alias("name"),
        squeezed("city").alias("city"),
        F.coalesce("_region", squeezed("country")).alias("country"),
        F.when(F.length(phone) > SHORTEST_PHONE, phone).alias("phone"),
        normalize_email("contact_email").alias("email"),
        F.concat_ws(" ", _person("contact_name"), _person("contact_surname")).alias("contact"),
        # The first letter and the end of the first word survive most slips of the pen.
        F.regexp_replace(F.lower(F.split(normalize_text("supplier_name"), " ")[0]), "^(.).*?(.{1,3})$", "$1$2").alias("sound"),
    ).withColumn("contact", F.when(F.contains("contact", F.lit(" ")), F.col("contact"))).distinct()


def _agreement(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    if field in SPELLED:
        level = level.when(5 * F.levenshtein(a, b) <= F.greatest(F.length(a), F.length(b)), SIMILAR)
    return level.otherwise(DIFFERENT).alias(field)


def _compared(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), *map(_agreement, FIELDS))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Each record beside the first one that shares two of its telling values."""
    values = {c: F.col(c) for c in ("phone", "email", "contact", "sound")}
    keys = [F.struct(F.lit(f"{x} {y}").alias("kind"), values[x].alias("x"), values[y].alias("y")) for x, y in combinations(values, 2)]
    keys.append(F.struct(F.lit("sound city").alias("kind"), F.col("sound").alias("x"), F.col("city").alias("y")))
    keys.append(F.struct(F.lit("name city").alias("kind"), F.col("name").alias("x"), F.col("city").alias("y")))
    whole = F.struct("id", *FIELDS)
    keyed = records.select(whole.alias("b"), F.explode(F.array(*keys)).alias("key")).where("key.x is not null and key.y is not null")
    first = keyed.groupBy("key").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    return _compared(keyed.join(first, "key").where("a.id != b.id")).distinct()


def unrelated_pairs(records: DataFrame, n: int) -> DataFrame:
    """Pairs of records that only chance brings together, about a third of ``n``."""
    whole = F.struct("id", *FIELDS)
    met = records.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, n // 2))).alias("_place")).agg(F.min(whole).alias("a"), F.max(whole).alias("b"))
    return _compared(met.where("a.id != b.id"))


def equal_by_chance(records: DataFrame) -> list[float]:
    """By field, the share of all pairs of records with equal values, counted by value."""
    fields = F.array(*(F.struct(F.lit(i).alias("field"), F.col(f).cast("string").alias("value")) for i, f in enumerate(FIELDS)))
    values = records.select(F.inline(fields)).where("value is not null").groupBy("field", "value").agg(F.count("*").cast("double").alias("n"))
    pairs = values.groupBy("field").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("equal"), F.sum("n").alias("n")).collect()
    shares = {r.field: min((r.equal + 1) / (r.n * r.n), 0.999) for r in pairs}
    return [shares.get(i, 0.5) for i in range(len(FIELDS))]


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct comparison results, at most 1,296, and how many pairs have each."""
    rows = pairs.groupBy(*FIELDS).count().orderBy(*FIELDS).collect()
    table = np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, len(FIELDS) + 1)
    return table[:, :-1], table[:, -1].astype(float)


def _shares(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """By field and level, the share of pairs that reach it where neither value is missing."""
    counts = np.array([[weights[patterns[:, f] == level].sum() + 0.5 for level in (DIFFERENT, SIMILAR, EQUAL)] for f in range(len(FIELDS))])
    return counts / counts.sum(axis=1, keepdims=True)


def learn_weights(candidates: DataFrame, records: DataFrame, n: int, steps: int = 50) -> list[tuple]:
    """Comparison results that make one company more likely than two."""
    patterns, counts = _patterns(candidates)
    chance = _shares(*_patterns(unrelated_pairs(records, n)))
    equal = np.array(equal_by_chance(records))
    chance[:, :EQUAL] *= ((1 - equal) / (1 - chance[:, EQUAL]))[:, None]
    chance[:, EQUAL] = equal
    same = np.tile([0.1, 0.2, 0.7], (len(FIELDS), 1))
    all_pairs = max(1.0, n * (n - 1) / 2)
    matches = counts.sum() / 2

    def log_odds() -> np.ndarray:
        prior = min(max(matches / all_pairs, 1e-30), 0.5)
        gain = np.log(same / chance)
        known = np.where(patterns == MISSING, 0.0, gain[np.arange(len(FIELDS)), np.maximum(patterns, 0)])
        return known.sum(axis=1) + np.log(prior / (1 - prior))

    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(log_odds(), -500, 500)))
        matches = (likely * counts).sum()
        same = _shares(patterns, likely * counts)
    return [tuple(map(int, p)) for p in patterns[log_odds() > 0]]


def company_groups(suppliers: DataFrame, stages: Stages, record_id: str = "supplier_id") -> DataFrame:
    """One row per ``record_id``: ``group_id`` is the lowest one of the same company.

    ``suppliers`` has the columns of the supplier master; others are ignored. Ids are whole
    numbers. Rows that share an id are versions of one record. Missing and placeholder
    values agree with nothing, so a record without any others is a group of its own. Rows
    with a NULL id are left out.
    """
    records = stages.store(comparable(suppliers.where(F.col(record_id).isNotNull()), record_id))
    n = records.count()
    candidates = stages.store(candidate_pairs(records))
    good = learn_weights(candidates, records, n)
    level = ", ".join(f"{f} int" for f in FIELDS)
    accepted = F.broadcast(suppliers.sparkSession.createDataFrame(good, level))
    groups = connected_components(candidates.join(accepted, list(FIELDS), "left_semi").select("a", "b"), stages)
    found = records.select("id").distinct().join(groups, "id", "left")
    return found.select(F.col("id").alias(record_id), F.coalesce("component", "id").alias("group_id"))
