"""Column expressions for parsing delimited text fields on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field: space, tab and carriage return.
_EDGE_SPACE = r"^[ \t\r]+|[ \t\r]+\z"
# An integer: optional sign and ASCII digits.
_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trimmed(value: Column) -> Column:
    """The value without leading and trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(value, _EDGE_SPACE, "")


def fields(line: Column, separator: str) -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    return F.split(line, separator.replace(".", r"\.").replace("|", r"\|"), -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) trimmed, or null when the line is shorter."""
    return trimmed(F.try_element_at(parts, F.lit(index + 1)))


def as_int64(value: Column) -> Column:
    """The value as a bigint when it is an integer within 64 bits, else null."""
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def as_finite_double(value: Column) -> Column:
    """The value as a double when it is a finite decimal number, else null.

    ``nan`` and ``inf`` spellings fail the pattern; numbers too large for a
    double parse to infinity and are rejected as well.
    """
    parsed = value.try_cast("double")
    return F.when(
        value.rlike(_DECIMAL) & parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))),
        parsed,
    )
