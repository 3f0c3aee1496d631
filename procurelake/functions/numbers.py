"""Integer rules for dirty identifiers and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

# An identifier: digits, optionally followed by a dot and only zeros.
_WHOLE = r"^([0-9]+)(\.0+)?\z"
# A non-negative decimal that may be rounded to a whole number.
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_integer(col: Column | str, dtype: DataType | None = None) -> Column:
    """Read an identifier as a bigint, NULL when it is not a clean whole number.

    Text is trimmed of spaces and must be digits with an optional all-zero
    fraction that fits a bigint: ``' 12 '``, ``'12.00'`` and ``'012'`` give 12;
    ``'12.5'``, ``'-1'``, ``'1e3'``, ``'12.'`` and ``''`` give NULL. Numeric
    input is judged by value, so large doubles are not lost to scientific
    notation.
    """
    c = _col(col)
    if isinstance(dtype, IntegralType):
        return F.when(c >= 0, c.cast("bigint"))
    if isinstance(dtype, (DoubleType, FloatType)):
        ok = (~F.isnan(c)) & (c >= 0) & (c == F.floor(c))
        return F.when(ok, c.try_cast("bigint"))
    s = F.trim(c.cast("string"))
    return F.when(s.rlike(_WHOLE), F.regexp_extract(s, _WHOLE, 1).try_cast("bigint"))


def to_rounded_integer(col: Column | str, dtype: DataType | None = None) -> Column:
    """Round a non-negative number half up to a bigint; anything else is NULL.

    2.5 gives 3, 2.49 gives 2 and 0 stays 0; negative values, NaN, infinities
    and NULL give NULL. Text input must be an unsigned decimal.
    """
    c = _col(col)
    if dtype is None or isinstance(dtype, StringType):
        s = F.trim(c.cast("string"))
        return F.when(s.rlike(_DECIMAL), F.round(s.cast("double")).try_cast("bigint"))
    if isinstance(dtype, IntegralType):
        return F.when(c >= 0, c.cast("bigint"))
    d = c.cast("double")
    return F.when((~F.isnan(d)) & (d >= 0), F.round(d).try_cast("bigint"))


def integer_reason(raw: Column | str, parsed: Column | str, name: str) -> Column:
    """Quarantine reason for an integer rule: missing_<name>, invalid_<name> or NULL."""
    return (
        F.when(_col(parsed).isNotNull(), F.lit(None).cast("string"))
        .when(_col(raw).isNull(), F.lit(f"missing_{name}"))
        .otherwise(F.lit(f"invalid_{name}"))
    )
