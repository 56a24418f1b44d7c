"""Column expressions for raw comma-separated text.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus and ASCII digits (the INTEGER format).
INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal number with an optional sign, fraction and exponent (the FLOAT format).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# One or more ASCII digits (a logbook year).
DIGITS_TEXT = r"^[0-9]+\z"
# A double-quoted CSV field, doubled quotes allowed inside.  Possessive
# quantifiers keep Java's matcher iterative on long quoted fields.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str) -> Column:
    """Split on every comma, ignoring quotes and keeping empty pieces at both ends."""
    return F.split(_col(c), ",", -1)


def field_at(fields: Column | str, i: int | Column) -> Column:
    """Element at a 0-based position; NULL past either end instead of an error."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.get(_col(fields), idx)


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def remove_spaces(c: Column | str) -> Column:
    """Remove every U+0020 space, inner ones too; tabs and no-break spaces stay."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def remove_whitespace(c: Column | str) -> Column:
    """Remove every Unicode white-space character (spaces, tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(_col(c), r"(?U)\s", "")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def is_integer_text(c: Column | str) -> Column:
    """Optional minus and ASCII digits that fit a signed 64-bit integer."""
    c = _col(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def parse_integer(c: Column | str) -> Column:
    """bigint of INTEGER-format text, NULL when the text does not fit."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def is_float_text(c: Column | str) -> Column:
    """A finite decimal number, exponent allowed."""
    c = _col(c)
    d = c.try_cast("double")
    return c.rlike(DECIMAL_TEXT) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def parse_float(c: Column | str) -> Column:
    """double of FLOAT-format text, NULL when the text does not fit."""
    c = _col(c)
    return F.when(is_float_text(c), c.try_cast("double"))


def parse_bool01(c: Column | str) -> Column:
    """'1' -> true, '0' -> false, anything else NULL."""
    c = _col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def trim_whitespace(c: Column | str) -> Column:
    """Remove white space (any Unicode white-space character) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def year_value(c: Column | str) -> Column:
    """int year when the trimmed text is one or more ASCII digits, else NULL."""
    t = trim_whitespace(c)
    return F.when(t.rlike(DIGITS_TEXT), t.try_cast("int"))


def integer_less(a: Column | str, b: Column | str) -> Column:
    """Whether one decimal integer text is less than another, whatever their lengths."""
    texts = [_col(c) for c in (a, b)]
    da, db = (F.regexp_replace(t, "^-?0*", "") for t in texts)
    na, nb = (t.startswith("-") & (d != "") for t, d in zip(texts, (da, db)))
    smaller = (F.length(da) < F.length(db)) | (F.length(da) == F.length(db)) & (da < db)
    larger = (F.length(da) > F.length(db)) | (F.length(da) == F.length(db)) & (da > db)
    return F.when(na != nb, na).when(na, larger).otherwise(smaller)


def empty_as_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def csv_field_count(c: Column | str) -> Column:
    """Number of fields of a CSV line under quoting rules: commas inside
    double quotes do not split, and a doubled quote is a quote.  Quotes count
    only where they begin a field."""
    unquoted = F.regexp_replace(_col(c), f"(^|,){QUOTED_FIELD}", "$1")
    return F.size(F.split(unquoted, ",", -1))
