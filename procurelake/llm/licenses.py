"""Finding licence notices in texts with a trained paragraph classifier.

A sparse logistic regression over single words and word pairs tells licence families and
ordinary text apart. It is trained on short notices, on random parts of them, and on
paragraphs of the corpus. A notice that no family explains well enough is ``unknown``;
where that begins is set on parts held back from training and on notices of other licences. Each prediction is confirmed or
refuted by the word pairs that the paragraph shares with the family's own notices. A notice
may be part of a longer paragraph, so its share found there counts as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.decontamination import index_words
from procurelake.llm.expressions import bit_positions, has_bit, let

#: Customary notices by licence family, and the paragraphs of the short licences.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "CC BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Released under the Mozilla Public License, version 2.0.",
    ),
    "reserved": ("All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without permission."),
}
#: Notices of further licences. They only set where "unknown" begins and are never trained on.
OTHER_NOTICES = (
    "Licensed under the Eclipse Public License, version 2.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the Artistic License 2.0.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "This font software is licensed under the SIL Open Font License, Version 1.1.",
    "This is free and unencumbered software released into the public domain.",
)
FAMILIES = (*NOTICES, "none")
PAIR_BITS = 1 << 20
#: A part of a notice counts from so many word pairs on; shorter notices must be whole.
LEAST_PAIRS = 5


def terms(ws: Column) -> Column:
    """Distinct words and word pairs."""
    pairs = F.when(F.size(ws) > 1, F.transform(F.slice(ws, 2, F.size(ws)), lambda w, i: F.concat_ws(" ", F.get(ws, i), w)))
    return F.array_distinct(F.concat(ws, F.coalesce(pairs, F.array().cast("array<string>"))))


@dataclass(frozen=True)
class LicenseModel:
    weights: dict[str, list[float]]
    bias: list[float]
    least: float
    notices: dict[str, list[list[str]]]  # the word pairs of each notice


def _parts(sentences: list[list[str]], random: np.random.Generator, n: int) -> list[list[str]]:
    """Random runs of at least half of a notice's words, at least three."""
    parts = []
    for _ in range(n):
        ws = sentences[random.integers(len(sentences))]
        size = random.integers(min(len(ws), max(3, len(ws) // 2)), len(ws) + 1)
        start = random.integers(len(ws) - size + 1)
        parts.append(ws[start : start + size])
    return parts


def _grams(ws: list[str]) -> set[str]:
    return {*ws, *(" ".join(p) for p in zip(ws, ws[1:]))}


def fit(spark: SparkSession, docs: DataFrame, background: int = 2000, parts: int = 120, steps: int = 300) -> LicenseModel:
    """Train on the notices and on plain paragraphs of the corpus.

    These are the second and third line of ``background`` documents, with up to 60 words each.
    """
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    rows += [("other", text) for text in OTHER_NOTICES]
    known = spark.createDataFrame(rows, "family string, text string").select("family", index_words(F.col("text")).alias("w")).collect()
    by_family = {f: [r.w for r in known if r.family == f] for f in NOTICES}
    sample = docs.where("text is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(background).select(F.split("text", "\n").alias("p"))
    plain = sample.select(F.explode(F.slice("p", 2, 2)).alias("p")).select(F.slice(index_words(F.col("p")), 1, 60).alias("w"))
    # Paragraphs of the corpus that are notices themselves would be wrong examples.
    notice = {g for ws in by_family.values() for w in ws for g in zip(w, w[1:])}
    plain = [r.w for r in plain.collect() if len(r.w) > 2 and not notice & set(zip(r.w, r.w[1:]))]
    random = np.random.default_rng(11)
    examples = [(k, w) for k, f in enumerate(NOTICES) for w in by_family[f] * 5 + _parts(by_family[f], random, parts)]
    examples += [(len(NOTICES), w) for w in sorted(plain)] + [(len(NOTICES), [])]
    held = np.arange(len(examples)) % 4 == 3
    vocabulary = sorted({g for k, w in examples if k < len(NOTICES) for g in _grams(w)})
    index = {g: i for i, g in enumerate(vocabulary)}
    x = np.zeros((len(examples), len(vocabulary)), dtype=np.float32)
    for i, (_, w) in enumerate(examples):
        x[i, [index[g] for g in _grams(w) if g in index]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[[k for k, _ in examples]]
    weights, bias = np.zeros((len(vocabulary), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)

    def chances(rows: np.ndarray) -> np.ndarray:
        odds = rows @ weights + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    # Proximal gradient steps: the penalty sets weights of idle terms to exactly zero.
    share = (y / y[~held].sum(axis=0)).sum(axis=1)[~held, None]
    for _ in range(steps):
        error = (chances(x[~held]) - y[~held]) * share
        weights -= 0.3 * (x[~held].T @ error)
        bias -= 0.3 * error.sum(axis=0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.0006, 0)
    right = (chances(x[held]) * y[held]).sum(axis=1)[y[held, -1] == 0]
    other = np.zeros((len(OTHER_NOTICES), len(vocabulary)), dtype=np.float32)
    for i, r in enumerate(r for r in known if r.family == "other"):
        other[i, [index[g] for g in _grams(r.w) if g in index]] = 1
    foreign = chances(other)[:, :-1].max(axis=1)
    # The limit that tells best between parts of known notices and notices of other licences.
    limits = np.sort(np.append(right, foreign + 1e-6))
    least = float(max(limits, key=lambda t: (right >= t).mean() + (foreign < t).mean()))
    table = {g: weights[i].tolist() for g, i in index.items() if weights[i].any()}
    pairs = {f: [sorted({" ".join(p) for p in zip(w, w[1:])}) for w in ws] for f, ws in by_family.items()}
    return LicenseModel(table, bias.tolist(), least, pairs)


def find_notices(spark: SparkSession, docs: DataFrame, model: LicenseModel, confirm: float = 0.5) -> DataFrame:
    """One row per licence paragraph: ``doc_id, paragraph, family, probability, overlap, confirmed``.

    Paragraphs are lines, counted from 0. ``overlap`` is the share of the paragraph's word
    pairs that the family's notices contain, or the share of one notice that the paragraph
    contains if that is larger. Notices of family ``unknown`` are never confirmed. NULL and
    empty texts have no notices; repeated rows are reported each. Long texts cost no more
    memory than their longest line.
    """
    pairs = sorted({p for notices in model.notices.values() for ps in notices for p in ps})
    bits = bit_positions(spark.createDataFrame([(p,) for p in pairs], "t string").select(F.pmod(F.xxhash64("t"), F.lit(PAIR_BITS)).alias("p")), PAIR_BITS)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    paired = lambda ws: F.transform(F.slice(ws, 2, F.size(ws)), lambda w, i: F.concat_ws(" ", F.get(ws, i), w))
    known = lambda ws: F.exists(paired(ws), lambda t: has_bit(bits, F.pmod(F.xxhash64(t), F.lit(PAIR_BITS))))
    # Without a pair of words that some notice has, the answer is "none".
    found = let(index_words(F.col("line")), lambda ws: F.when((F.size(ws) > 1) & known(ws), terms(ws)))
    lines = lines.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "paragraph", found.alias("_terms"))
    near = lines.select("_row", "doc_id", "paragraph", F.explode("_terms").alias("term"))
    families = [[set(ps) for ps in notices] for notices in model.notices.values()]
    # Whether each family as a whole, and then each single notice, has the term.
    sets = [set().union(*notices) for notices in families] + [ps for notices in families for ps in notices]
    rows = [(t, *model.weights.get(t, [0.0] * len(FAMILIES)), *(t in ps for ps in sets)) for t in sorted({*model.weights, *pairs})]
    names = [f"w{k}" for k in range(len(FAMILIES))], [f"in{k}" for k in range(len(sets))]
    table = spark.createDataFrame(rows, "term string, " + ", ".join([f"{n} double" for n in names[0]] + [f"{n} boolean" for n in names[1]]))
    sums = [F.coalesce(F.sum(n), F.lit(0.0)) + b for n, b in zip(names[0], model.bias)]
    shares, single = [], iter(range(len(families), len(sets)))
    for name, notices in zip(names[1], families):
        whole = [(F.count_if(names[1][k]), len(sets[k])) for k in (next(single) for _ in notices)]
        parts = [F.when(n >= min(size, LEAST_PAIRS), n / size) for n, size in whole]
        shares.append(F.greatest(F.count_if(name) / F.count_if(F.contains("term", F.lit(" "))), *parts))
    scored = near.join(F.broadcast(table), "term", "left").groupBy("_row", "doc_id", "paragraph").agg(F.array(*sums).alias("z"), F.array(*shares, F.lit(0.0)).alias("shares"))
    top = F.array_max("z")
    total = F.aggregate("z", F.lit(0.0), lambda a, v: a + F.exp(v - F.array_max("z")))
    best = F.array_position("z", top).cast("int")
    scored = scored.select("doc_id", "paragraph", best.alias("best"), (1 / total).alias("probability"), F.get("shares", best - 1).alias("overlap"))
    family = F.when(F.col("probability") < model.least, "unknown").otherwise(F.get(F.array(*map(F.lit, FAMILIES)), F.col("best") - 1))
    found = scored.where(F.col("best") < len(FAMILIES))
    return found.select("doc_id", "paragraph", family.alias("family"), "probability", "overlap", ((F.col("overlap") >= confirm) & (F.col("probability") >= model.least)).alias("confirmed"))
