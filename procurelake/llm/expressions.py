"""Column expressions that several text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays.

    ``lower`` also changes accented letters, so it serves only texts without any.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, separators: str = BLANK) -> Column:
    """The non-empty pieces of ``text`` between separators; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def bit_positions(values: DataFrame, bits: int) -> Column:
    """A constant bit array with the positions in ``values`` (column ``p``) set.

    At most ``bits`` / 64 numbers reach the driver, however many rows there are.
    """
    rows = values.groupBy(F.expr("int(p div 64)").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(p % 64))")).alias("value"))
    words = [0] * (bits // 64)
    for row in rows.collect():
        words[row.word] = row.value
    # The optimizer turns this into one array, where a literal list would become
    # an expression for each number.
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def has_bit(array: Column, position: Column) -> Column:
    return F.getbit(F.get(array, F.floor(position / 64).cast("int")), (position % 64).cast("int")) == 1
