"""Catalog-driven checks and typing of raw trace lines.

A trace line is comma-separated with no quoting; an empty field is a
missing value.  One regular expression per table, made from the catalog,
tells whether a whole line has the right width, its mandatory fields and
only well-formed values; only lines with long digit runs or exponents are
also checked for numbers out of range.  The values of a valid line then
need no further checks.  This keeps the generated code small enough for the
JVM to compile it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracescope.catalog import BOOLEAN, FLOAT, INTEGER, TEXT, TraceTable
from tracescope.functions.text import (
    drop_trailing_cr, empty_as_null, field_at, parse_bool01, parse_float, parse_integer, split_fields,
)

# A non-empty value of each format.  Possessive quantifiers keep the matcher from trying other ways to split a field.
VALUE_TEXT = {
    INTEGER: r"-?[0-9]++",
    FLOAT: r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    BOOLEAN: "[01]",
    TEXT: "[^,]++",
}
# Only such lines can hold a number that doesn't fit 64 bits.
MAY_OVERFLOW = "[0-9]{19}|[eE]"


def line_pattern(table: TraceTable, formats: bool = True, mandatory: bool = True) -> str:
    """Matches lines of the table's width whose values fit their formats and whose mandatory fields aren't empty."""
    parts = []
    for field in table.fields:
        value = VALUE_TEXT[field.fmt if formats else TEXT]
        parts.append(value if mandatory and field.mandatory else f"(?:{value})?+")
    return "^" + ",".join(parts) + r"\z"


def clean_line(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return drop_trailing_cr(line)


def fields_of(line: Column | str) -> Column:
    return split_fields(clean_line(line))


def typed_value(fmt: str, value: Column) -> Column:
    empty = value == ""
    if fmt == INTEGER:
        v = parse_integer(value)
    elif fmt == FLOAT:
        v = parse_float(value)
    elif fmt == BOOLEAN:
        v = parse_bool01(value)
    else:
        v = value
    return F.when(~empty, v)


class LineChecks:
    """Expressions over a line's clean ``text`` and its ``fields`` array for one trace table."""

    def __init__(self, table: TraceTable, text: Column, fields: Column):
        self.table = table
        self.text = text
        self.fields = fields

    def _value(self, name: str) -> Column:
        return field_at(self.fields, self.table.column_names.index(name))

    @property
    def width_ok(self) -> Column:
        return F.size(self.fields) == self.table.width

    def empty(self, name: str) -> Column:
        return self._value(name) == ""

    @property
    def in_range(self) -> Column:
        """Whether all numbers of a line of well-formed values fit their types."""
        ok = ~self.text.rlike(MAY_OVERFLOW)
        fits = {
            INTEGER: lambda v: (v == "") | v.try_cast("bigint").isNotNull(),
            FLOAT: lambda v: (v == "") | (F.abs(v.try_cast("double")) < float("inf")),
        }
        checks = [
            F.forall(F.array(*[self._value(f.name) for f in self.table.fields if f.fmt == fmt]), fit)
            for fmt, fit in fits.items()
            if any(f.fmt == fmt for f in self.table.fields)
        ]
        return ok | (checks[0] if len(checks) == 1 else checks[0] & checks[1])

    @property
    def formats_ok(self) -> Column:
        return self.text.rlike(line_pattern(self.table, mandatory=False)) & self.in_range

    @property
    def valid(self) -> Column:
        return self.text.rlike(line_pattern(self.table)) & self.in_range

    @property
    def reason(self) -> Column:
        """Why an invalid line is rejected, first failing check wins."""
        width = F.concat(F.lit("width "), F.size(self.fields).cast("string"), F.lit(f" != {self.table.width}"))
        return (
            F.when(~self.width_ok, width)
            .when(~self.text.rlike(line_pattern(self.table, formats=False)), F.lit("missing mandatory field"))
            .otherwise(F.lit("value does not fit its format"))
        )

    def typed_columns(self) -> list[Column]:
        """The values of a valid line; those of other lines mean nothing."""
        values = [(f, self._value(f.name)) for f in self.table.fields]
        return [(empty_as_null(v) if f.fmt == TEXT else v.try_cast(f.spark_type)).alias(f.name) for f, v in values]
