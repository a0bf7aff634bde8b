"""Shape-guarded parsing of delivered text into dates, integers and fixed-point decimals.

A value is parsed only when its trimmed text has the accepted shape; anything else takes the
column's fallback. A value of accepted shape that still cannot be represented (a day that does
not exist, a number beyond the type) fails the job instead of turning into a silent default.
The guards are anchored with ``\\A`` and ``\\z`` so that a trailing newline does not match.

Spark evaluates an expression inside a condition once for every place where it stands. So a parsed value stands
in one place only, with ``coalesce`` to the error instead of a test for null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import col_of, trim_spaces

ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_SHAPE = r"\A-?[0-9]+\z"
DECIMAL_SHAPE = r"\A-?[0-9]+([.,][0-9]+)?\z"

FALLBACK_DATE = _dt.date(2000, 1, 1)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("<null>"))))


def is_iso_date_text(c: str | Column) -> Column:
    """True when the space-trimmed text is shaped ``dddd-dd-dd`` (null for null input)."""
    return trim_spaces(c).rlike(ISO_DATE_SHAPE)


def parse_iso_date(c: str | Column, default: _dt.date = FALLBACK_DATE) -> Column:
    """Trimmed ``dddd-dd-dd`` text becomes that date, anything else ``default``.
    An ISO-shaped value that is not a real calendar date (or year 0000) raises."""
    t = trim_spaces(c)
    parsed = F.when(t >= "0001", t.try_cast(T.DateType()))
    checked = F.coalesce(parsed, _fail("not a calendar date: ", t).cast(T.DateType()))
    return F.when(t.rlike(ISO_DATE_SHAPE), checked).otherwise(F.lit(default))


def date_key(d: str | Column) -> Column:
    """Integer yyyymmdd key of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def is_integer_text(c: str | Column) -> Column:
    return trim_spaces(c).rlike(INTEGER_SHAPE)


def parse_integer(c: str | Column, default: int = 0) -> Column:
    """Trimmed optional minus and ASCII digits become an INT, anything else ``default``.
    A value of that shape outside the 32-bit range raises."""
    t = trim_spaces(c)
    checked = F.coalesce(t.try_cast(T.IntegerType()), _fail("integer out of range: ", t).cast(T.IntegerType()))
    return F.when(t.rlike(INTEGER_SHAPE), checked).otherwise(F.lit(default).cast(T.IntegerType()))


def decimal_text(c: str | Column) -> Column:
    """Trimmed text with every comma read as a decimal point."""
    return F.replace(trim_spaces(c), F.lit(","), F.lit("."))


def is_decimal_text(c: str | Column) -> Column:
    return trim_spaces(c).rlike(DECIMAL_SHAPE)


def parse_decimal(c: str | Column, dtype: T.DecimalType, default: int = 0) -> Column:
    """Trimmed text, commas read as points, shaped ``-?digits(.digits)?`` becomes a decimal of
    ``dtype`` rounded half away from zero; anything else ``default``. Never goes through
    binary floating point. A value of that shape too large for ``dtype`` raises."""
    t = decimal_text(c)
    checked = F.coalesce(t.try_cast(dtype), _fail("decimal out of range: ", t).cast(dtype))
    return F.when(is_decimal_text(c), checked).otherwise(F.lit(default).cast(dtype))


def is_blank(c: str | Column) -> Column:
    """Null, or empty after trimming spaces."""
    c = col_of(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def breaks_parsing(c: str | Column, dtype: T.DataType) -> Column:
    """True where the parser of a date, integer or decimal column would fail the job: the text has the
    accepted shape but stands for no value of ``dtype``."""
    if isinstance(dtype, T.DateType):
        day = F.try_to_date(trim_spaces(c), "yyyy-MM-dd")
        broken = is_iso_date_text(c) & (day.isNull() | (F.year(day) < 1))
    elif isinstance(dtype, T.DecimalType):
        broken = is_decimal_text(c) & decimal_text(c).try_cast(dtype).isNull()
    else:
        broken = is_integer_text(c) & trim_spaces(c).try_cast(dtype).isNull()
    return F.coalesce(broken, F.lit(False))
