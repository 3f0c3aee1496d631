"""Mixed-style date parsing as a native Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date styles, on the text trimmed of spaces: year-month-day with dashes, optionally
# followed by T and hh:mm:ss, year/month/day with slashes, and day-month-year with dashes.
# Years have four digits, months and days have one or two.
_YEAR_FIRST = r"^\d{4}(?:/\d{1,2}/\d{1,2}|-\d{1,2}-\d{1,2}(?:T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)\z"
_DAY_FIRST = r"^(\d{1,2})-(\d{1,2})-(\d{4})\z"


def parse_date(col: Column | str) -> Column:
    """Parse a date written in one of the accepted styles; anything else is NULL.

    Impossible calendar dates (``2025-02-30``) are NULL, the time of day is
    dropped, and NULL stays NULL. Each style is recognised by a regular
    expression first, so a style never reads another style's text.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.trim(c.cast("string"))
    day = F.substring_index(F.translate(s, "/", "-"), "T", 1)
    turned = F.regexp_replace(s, _DAY_FIRST, "$3-$2-$1")
    return F.when(s.rlike(_YEAR_FIRST), day.try_cast("date")).when(s.rlike(_DAY_FIRST), turned.try_cast("date"))


def month_start(col: Column | str) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def year_start(col: Column | str) -> Column:
    """1 January of the date's year (NULL stays NULL)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "year")
