"""Text normalisation as native Spark expressions.

Spark SQL has no Unicode normalisation function, so compatibility decomposition
(NFKD) followed by dropping non-ASCII is compiled, once per process, into two
lookup tables derived from Python's ``unicodedata``:

* every code point whose decomposition keeps exactly one ASCII character feeds one
  ``translate`` call (``é`` -> ``e``, ``Ａ`` -> ``A``);
* the few hundred code points that keep several ASCII characters (``ﬁ`` -> ``fi``, ``½`` -> ``12``, ``™`` -> ``TM``) are
  rewritten through a literal map, only on values that contain one of them.

Everything else outside ASCII is deleted afterwards, which is what the
decomposition does to letters without one (``ß``, ``Ł``, ``ø``) and to
non-Latin scripts.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges scanned when building the fold tables. Planes above the first two
# hold ideographs, which decompose to ideographs.
_FOLD_RANGES = [(0x80, 0xD800), (0xE000, 0x20000)]
# Python's str.isspace() treats these ASCII controls as whitespace as well.
_WS = r"\s\x1c-\x1f"


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """(source chars, target chars, multi-character expansions) for NFKD + ASCII."""
    src, dst, multi = [], [], {}
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            elif len(folded) > 1:
                multi[ch] = folded
    return "".join(src), "".join(dst), multi


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold_to_ascii(col: Column | str) -> Column:
    """Unicode compatibility decomposition, then deletion of non-ASCII characters."""
    src, dst, multi = fold_tables()
    c = _col(col).cast("string")
    # One literal string parsed into a map on the JVM (folded to a constant once);
    # \x01 separates entries and \x02 key from value, neither occurs in the table.
    packed = "\x01".join(f"{k}\x02{v}" for k, v in sorted(multi.items()))
    expansions = F.str_to_map(F.lit(packed), F.lit("\x01"), F.lit("\x02"))
    char_class = "[" + "".join(sorted(multi)).replace("\\", "\\\\").replace("]", "\\]").replace("^", "\\^").replace("-", "\\-") + "]"
    expanded = F.array_join(
        F.transform(F.split(c, ""), lambda ch: F.coalesce(F.element_at(expansions, ch), ch)), ""
    )
    widened = F.when(c.rlike(char_class), expanded).otherwise(c)
    folded = F.regexp_replace(F.translate(widened, src, dst), r"[^\x00-\x7F]", "")
    return F.when(c.rlike(r"[^\x00-\x7F]"), folded).otherwise(c)


def title_case(col: Column | str) -> Column:
    """ASCII title case: a letter is upper case at the start or after a non-letter."""
    c = _col(col)
    runs = F.regexp_extract_all(c, F.lit(r"([A-Za-z]+|[^A-Za-z]+)"), 1)
    mixed = F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    return F.when(c.rlike(r"^[A-Za-z ]*\z"), F.initcap(c)).otherwise(mixed)


def normalize_text(col: Column | str) -> Column:
    """Plain ASCII title case for names and places; an empty result is NULL.

    NFKD and deletion of non-ASCII; every character other than a letter, digit,
    whitespace, ``-`` or an apostrophe becomes a space; whitespace runs collapse
    to one space; the result is trimmed and title-cased. ``'VÄSTERÅS'`` gives
    ``'Vasteras'``, ``"o'neil-smith 3m"`` gives ``"O'Neil-Smith 3M"`` and
    ``'???'`` gives NULL. Idempotent.
    """
    s = fold_to_ascii(col)
    s = F.regexp_replace(s, rf"[^A-Za-z0-9{_WS}\-']", " ")
    s = F.trim(F.regexp_replace(s, rf"[{_WS}]+", " "))
    # A one-element array names the cleaned text, so that it is computed once per row.
    return F.transform(F.array(s), lambda text: F.when(text != "", title_case(text)))[0]


# An address: one '@', no whitespace, text before it, a dot inside the part after it.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def normalize_email(col: Column | str) -> Column:
    """Trimmed, lower-cased e-mail; malformed values and placeholders are NULL."""
    s = F.lower(F.trim(_col(col).cast("string")))
    return F.when(s.isin("", "null", "n/a", "unknown"), F.lit(None).cast("string")).when(
        s.rlike(EMAIL_PATTERN), s
    )


# Texts that stand for a missing value once trimmed of spaces and lower-cased.
MISSING_WORDS = ("", "nan", "none", "null")


def is_missing(col: Column | str, text: bool = True) -> Column:
    """NULL, or text that trimmed of spaces is empty or nan/none/null in any case."""
    c = _col(col)
    if not text:
        return c.isNull()
    return c.isNull() | F.lower(F.trim(c.cast("string"))).isin(*MISSING_WORDS)


def is_blank(col: Column | str) -> Column:
    """NULL or text that trimmed of spaces is empty (sentinel words are present)."""
    c = _col(col)
    return c.isNull() | (F.trim(c.cast("string")) == "")
