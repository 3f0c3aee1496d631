"""Column helpers checked on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata

from pyspark.sql import functions as F

from procurelake.functions.dates import parse_date
from procurelake.functions.numbers import to_integer, to_rounded_integer
from procurelake.functions.text import fold_to_ascii, is_missing, normalize_email, normalize_text


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_date_styles(spark):
    got = _one(
        spark,
        ["2025-03-04", "2025/3/4", "04-03-2025", "2025-03-04T10:11:12", "2025-02-30", "garbage", None, " 2025-01-02 "],
        parse_date,
    )
    d = dt.date
    assert got == [d(2025, 3, 4), d(2025, 3, 4), d(2025, 3, 4), d(2025, 3, 4), None, None, None, d(2025, 1, 2)]


def test_to_integer_text(spark):
    got = _one(spark, [" 12 ", "12.00", "012", "12.5", "-1", "1e3", "12.", "", None], to_integer)
    assert got == [12, 12, 12, None, None, None, None, None, None]


def test_to_rounded_integer(spark):
    got = _one(spark, ["2.5", "2.49", "0", "-1", "abc", None], to_rounded_integer)
    assert got == [3, 2, 0, None, None, None]


def test_normalize_text(spark):
    got = _one(spark, ["VÄSTERÅS", "o'neil-smith 3m", "???", "  new   york ", None], normalize_text)
    assert got == ["Vasteras", "O'Neil-Smith 3M", None, "New York", None]


def test_folding_equals_unicode_decomposition(spark):
    letters = [chr(i) for i in range(1, sys.maxunicode + 1) if not 0xD800 <= i < 0xE000]
    texts = ["".join(letters[i : i + 5000]) for i in range(0, len(letters), 5000)]
    expected = [unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode() for t in texts]
    assert _one(spark, texts, fold_to_ascii) == expected


def test_normalize_text_idempotent(spark):
    values = ["São Paulo", "MÜNCHEN", "a.b,c", "x  y"]
    once = _one(spark, values, normalize_text)
    assert _one(spark, once, normalize_text) == once


def test_normalize_email(spark):
    got = _one(spark, [" Bob@Example.COM ", "no-at-sign", "a@b", "null", "", None], normalize_email)
    assert got == ["bob@example.com", None, None, None, None, None]


def test_is_missing(spark):
    got = _one(spark, ["", " NaN ", "None", "null", "x", None], is_missing)
    assert got == [True, True, True, True, False, True]
