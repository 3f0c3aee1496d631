"""Each corpus job's operator against a plain Python version, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procurelake.llm import (
    class_model,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    quality_rules,
    repeated_text,
    surrogates,
    toxicity,
    url_filter,
)
from procurelake.sources.staging import Stages

SCHEMA = "doc_id long, text string"
VOCABULARY = [a + b for a in ("ba", "co", "dé", "fu", "gi", "lo") for b in ("n", "rt", "s", "mel", "ß", "k")]


def prose(seed: int, n: int) -> str:
    random_words = random.Random(seed)
    return " ".join(random_words.choice(VOCABULARY) + str(random_words.randrange(40)) for _ in range(n))


@pytest.fixture
def stages(spark):
    return Stages(spark, "tests")


def test_statistics_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "a b c\n\na b c\n d#"), (4, "x x x x")]
    found = quality_rules.text_statistics(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id")
    counts = [tuple(r)[2:] for r in found.collect()]
    assert counts == [(0,) * 5, (0,) * 5, (7, 8, 1, 1, 6), (4, 4, 0, 0, 4)]


def test_decision_list_rejects_bad_rows_only(spark):
    rows = [(i, prose(i, 60) + (" ###" * 9 if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    rules = quality_rules.learn_decision_list(quality_rules.labelled_statistics(docs, labels.where("doc_id < 150")))
    judged = quality_rules.judge(docs, rules)
    assert judged.where((F.col("doc_id") % 4 == 0) != F.col("rejected_by").isNotNull()).count() == 0
    assert quality_rules.learn_decision_list(quality_rules.labelled_statistics(docs, labels.limit(0))).rules == ()


def test_packing_gives_back_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, None), (2, ""), (3, prose(3, 3000)), (50, "a" + " " * 1_200_000 + "b"), *((i, prose(i, 40 * i)) for i in range(4, 30)), (4, "again")]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for i, t in rows)
    texts, found = {}, []
    for r in sorted(packed, key=lambda r: (r.doc_id, r.doc_tokens, r.start)):
        texts.setdefault((r.doc_id, r.doc_tokens), []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    found = sorted((i, *ids) for (i, _), ids in texts.items())
    assert found == expected
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 2048 or n & (n - 1) == 0 for n in sequences.values())


def test_url_rules_and_exact_list_membership(spark, stages):
    hosts = [f"h{i}.site{i % 50}.org" for i in range(2000)]
    rows = [(i, f"http://{h}/x?y") for i, h in enumerate(hosts)] + [(-1, None), (-2, "nowhere"), (-3, "x://WWW.A.com/en/1")]
    blocked = spark.createDataFrame([(f"site{i}.org",) for i in range(0, 50, 7)] + [(None,)], "key string")
    rules = (url_filter.UrlRule("com", "/", "allow"), url_filter.UrlRule("a.com", "/en/", "block"))
    judged = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, blocked, stages).collect()}
    assert all((judged[i].verdict == "block") == (i % 50 % 7 == 0) for i in range(2000))
    assert [judged[i].verdict for i in (-1, -2, -3)] == ["allow", "allow", "block"]
    assert judged[-3].host == "www.a.com" and judged[-3].rule == "a.com/en/"


def test_sites_with_a_marked_name_are_blocked_by_filter_and_by_join(spark, stages):
    hosts = ["www.big-casino.org", "big-casino.org", "casinos.org", "a.pills.shop.net", "shop.net", "casino"]
    rows = [(i, f"http://{h}/", "kept") for i, h in enumerate([*hosts, *hosts])] + [(-1, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, key string")
    blocked = url_filter.marked_sites(pages, ("casino", "pills"))
    assert sorted(r.key for r in blocked.collect()) == ["big-casino.org", "casino", "pills.shop.net"]
    expected = ["block", "block", "allow", "block", "allow", "block"]
    for max_bytes in (1 << 20, 0):
        judged = url_filter.judge_urls(pages, (), blocked, stages, max_bytes=max_bytes)
        assert judged.columns == ["page_id", "url", "key", "host", "path", "rule", "verdict"]
        assert [r.verdict for r in judged.orderBy("page_id").collect()] == ["allow", *expected, *expected]
    assert url_filter.judge_urls(pages.limit(0), (), blocked.limit(0), stages).count() == 0


def test_near_duplicates_match_all_pairs(spark, stages):
    base = [prose(i, 80).split() for i in range(12)]
    rows = [(100, None), (101, ""), (102, "one two"), (103, "One  two")]
    for i in range(60):
        words = list(base[i % 12])
        for k in range(i // 12):
            words[(7 * i + 13 * k) % 80] = f"new{i}{k}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), stages, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_benchmark_passages(spark, stages):
    item = prose(1, 14)
    first, second, *others = item.split()
    rows = [(1, prose(2, 30) + " X " + item + ", " + prose(3, 5)), (2, prose(4, 50)), (3, None), (3, "Short!"), (4, " ".join([second, first, *others[:8]]))]
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, benchmark, stages).collect())
    assert [f[2:] for f in found if f[0] in (2, 3, 4)] == [(0, []), (0, []), (1, ["8"]), (0, [])]
    assert found[0][2:] == (14, ["7"])
    _, near = decontamination.find_passages(docs, benchmark, stages, slack=2)
    assert near.where("not exact and item_id = 7").count() > 0
    near = {r.doc_id: (r.n_hit, r.near_item_ids) for r in decontamination.contamination(docs, benchmark, stages, slack=2).collect()}
    assert near[4] == (0, ["7"]) and near[1] == (14, []) and near[2] == (0, [])


def test_benchmark_passages_equal_a_search_for_every_window(spark, stages):
    rng = random.Random(8)
    items = {i: " ".join(rng.choice("abcd") for _ in range(n)) for i, n in enumerate([2, 4, 5, 7, 7, 9, 0])}
    texts = {i: ", ".join(rng.choice("ABcde") for _ in range(rng.randint(0, 60))) for i in range(60)}
    texts[60] = "; ".join(["a"] * 40 + items[5].split() * 30)
    expected = {}
    for i, text in texts.items():
        words, hit, found = re.findall("[a-z]", text.lower()), set(), set()
        for item, content in items.items():
            w = content.split()
            width = min(4, len(w))
            windows = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if w else set()
            for k in range(len(words)):
                if width and tuple(words[k : k + width]) in windows:
                    hit |= set(range(k, k + width))
                    found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found))
    docs, benchmark = spark.createDataFrame(list(texts.items()), SCHEMA), spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = decontamination.contamination(docs, benchmark, stages, width=4, slack=1).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == expected


def test_surrogates_keep_format_and_identity(spark, stages):
    text = "Mr. John Smith, j.smith@mail.org or J.Smith@mail.org, +1 (017) 555-7713, 10.0.0.17"
    docs = spark.createDataFrame([(1, text), (2, text + "!"), (3, None), (4, "no. 5")], SCHEMA)
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key", stages).collect()}
    new = found[1].text
    assert not any(old in new for old in ("John", "smith", "555-7713", "10.0.0.17"))
    assert found[2].text == new + "!" and found[3].text is None and found[4].text == "no. 5"
    first, second = new.split(", ")[1].split(" or ")
    assert first.lower() == second.lower() and first.endswith(".org")


def test_later_mentions_keep_the_surrogate_of_a_name(spark, stages):
    # Made-up people.
    text = "Mr John Smith came. John Smith left, and Mr Smith rang. Smith & Smithson: Mrs Smith. a@b.de"
    rows = spark.createDataFrame([(1, text, "kept"), (2, "John Smith", "kept")], "doc_id long, text string, _id string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "key", stages).collect()}
    assert all(r._id == "kept" for r in found.values()) and found[1].n_replaced == 4
    assert found[2].text == "John Smith"  # nothing in this text says that it is a person
    name = re.match(r"Mr (\w+) (\w+) came", found[1].text)
    first, last = name.groups()
    assert found[1].text.startswith(f"Mr {first} {last} came. {first} {last} left, and Mr {last} rang. {last} & Smithson: Mrs ")
    assert first != "John" and not re.search(r"\bSmith\b", found[1].text)


def test_surrogates_do_not_run_out(spark, stages):
    # Made-up names and addresses, more than there are surrogates of their length.
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = ["Mr Q" + "".join(letters[i // 26**k % 26] for k in range(4)) for i in range(20_000)]
    mails = [f"{a}@{b}.de" for a in letters for b in letters] + ["用户@例子.中国"]
    rows = [(i, f"{value} and Mr Smith") for i, value in enumerate(names + mails)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key", stages).collect()
    assert len(found) == len(rows) and all(r.n_replaced == 2 for r in found)
    new = {r.text.split(" and ")[0] for r in found}
    assert len(new) == len(rows) and not new & {*names, *mails}
    assert len({r.text.split(" and ")[1] for r in found}) == 1 and not any("用" in v or "例" in v for v in new)


def test_toxicity_finds_the_sentence(spark):
    # Harmless made-up words stand for insults.
    rows = [(i, prose(i, 20) + ". " + ("you zorgul. " if i % 3 == 0 else "") + prose(i + 900, 20) + ".") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None)], SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).where("doc_id < 200")
    scored = toxicity.score(docs.where("doc_id >= 200"), toxicity.fit(docs, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scored if r.doc_id < 900)
    assert all("zorgul" in r.worst_sentence for r in scored if r.score >= 0.7)


def test_language_model_is_a_distribution_and_beats_single_words(spark, stages):
    rows = [(i, " ".join(random.Random(i).choice(("aa bb", "cc dd")) for _ in range(30))) for i in range(60)] + [(90, None), (91, "new")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model, counts = class_model.fit(docs.where("doc_id < 50"), stages)
    scored = class_model.score(docs.where("doc_id >= 50"), model, counts, stages).collect()
    assert all(r.score > r.base_score for r in scored if r.doc_id < 60)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in scored if r.doc_id >= 90} == {90: (1, 1), 91: (2, 1)}
    assert np.allclose((10**model.transitions).sum(axis=1), 1)


def test_rare_words_get_the_class_of_their_neighbours(spark, stages, monkeypatch):
    # Two made-up languages, whose rare words end alike.
    def text(i: int) -> str:
        draw, side = random.Random(i), "ab"[i % 2]
        return " ".join(f"{side}{draw.randrange(300)}" if k % 9 else f"{side}{i // 2 % 40}rare" for k in range(1, 100))

    docs = spark.createDataFrame([(i, text(i)) for i in range(800)], SCHEMA)
    asked = spark.createDataFrame([(1, "a1 a2 a7rare a3 a4"), (2, "a1 a2 b7rare a3 a4"), (3, "a1 newrare")], SCHEMA)
    scores = []
    for held in (class_model.FREQUENT, class_model.OWN):
        monkeypatch.setattr(class_model, "FREQUENT", held)
        model, vocabulary = class_model.fit(docs, stages)
        assert vocabulary.count() == model.vocabulary - 1 - class_model.OWN
        scores.append({r.doc_id: (r.n_known, r.base_score, r.score) for r in class_model.score(asked, model, vocabulary, stages).collect()})
    assert scores[0][1][2] > scores[0][2][2] + 1
    assert all(np.allclose(scores[0][i], scores[1][i]) for i in (1, 2, 3))


def test_counting_words_takes_little_memory():
    texts = (" ".join(map(str, range(i, i + 100_000))) for i in range(0, 2_900_000, 100_000))
    tracemalloc.start()
    try:
        parts = class_model._count_words(pa.RecordBatch.from_pydict({"text": [t]}) for t in texts)
        assert sum(part.num_rows for part in parts) == 2_900_001
        assert tracemalloc.get_traced_memory()[1] < 300 << 20
    finally:
        tracemalloc.stop()


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, prose(1, 9) + "\nReleased under the MIT License.\nthe license of a driver"), (2, None), (3, "plain\ntext here now")], SCHEMA)
    found = licenses.find_notices(spark, docs, licenses.fit(spark, docs)).where("confirmed").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(1, 1, "MIT")]


def test_license_notices_within_longer_paragraphs(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."
    )
    line = f"{prose(3, 8)} Released under the MIT License. {prose(4, 8)}"
    docs = spark.createDataFrame([(1, mit), (2, bsd), (3, line), (4, f"{prose(5, 9)} gave up all rights {prose(6, 9)}")], SCHEMA)
    found = licenses.find_notices(spark, docs, licenses.fit(spark, docs)).where("confirmed").collect()
    assert {(r.doc_id, r.family) for r in found} == {(1, "MIT"), (2, "BSD"), (3, "MIT")}


def test_notices_of_other_licences_are_unknown(spark):
    texts = [
        "Released under the zlib License.",
        "This project is licensed under the Microsoft Reciprocal License.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: (r.family, r.confirmed) for r in licenses.find_notices(spark, docs, licenses.fit(spark, docs)).collect()}
    assert found == {0: ("unknown", False), 1: ("unknown", False), 2: ("MIT", True), 3: ("Apache", True)}


def test_repeated_text_is_removed_to_the_byte(spark, stages):
    shared = prose(5, 40)
    rows = [(1, prose(1, 50) + shared), (2, "é" + shared + prose(2, 30) + shared), (3, None), (4, "short"), (5, "short"), (6, "ab" * 120)]
    rows += [(i, prose(i, 6) + shared[: 90 + 7 * i] + prose(i + 50, 6)) for i in range(7, 15)]
    seen, expected = set(), {}
    for i, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        expected[i] = bytes(c for c, g in zip(raw, gone) if not g)
    # Also with anchors that count as hot from two or three surroundings on.
    for most in (20_000, 2, 1):
        found = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA), stages, most)
        assert {r.doc_id: bytes(r.kept) for r in found.collect()} == expected


def test_empty_tables(spark, stages):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none, stages).count() == 0
    assert repeated_text.remove_repeats(none, stages).count() == 0
    assert surrogates.replace_personal_data(none, "key", stages).count() == 0
    assert decontamination.contamination(none, none.withColumnRenamed("doc_id", "item_id"), stages).count() == 0
    model, counts = class_model.fit(none, stages)
    assert class_model.score(none, model, counts, stages).count() == 0
    assert toxicity.score(none, toxicity.fit(none, none.select("doc_id", F.lit(1).alias("toxic")))).count() == 0
    assert licenses.find_notices(spark, none, licenses.fit(spark, none)).count() == 0


def test_good_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "fine words here", 5), (2, "### ### ###", None)], SCHEMA + ", n_words int")
    rules = quality_rules.DecisionList(((quality_rules.Condition("symbol_share", True, 0.5),),))
    assert [tuple(r) for r in quality_rules.keep_good(docs, rules).collect()] == [(1, "fine words here", 5)]
