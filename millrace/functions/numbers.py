"""Strict parsing of integer keys and decimal feature values.

Spark's casts are lenient (``'1.5f'``, ``'0x1p3'`` and ``'NaN'`` all become
floats), so text is checked against an explicit grammar before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from keys and fields: space, tab, carriage return, line feed.
WHITE = " \t\r\n"
_WS = r"[ \t\r\n]"

# A finite decimal number with an optional exponent: 1, -2.5, .5, 5., 1e-3.
# Possessive quantifiers keep matching linear on long lines.
DECIMAL = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# One whole comma-separated field holding a decimal number, white space around it.
_DECIMAL_FIELD = rf"(?<=\A|,){_WS}*+{DECIMAL}{_WS}*+(?=,|\z)"

INTEGER = r"\A[+-]?[0-9]+\z"


def trim_white(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE))


def is_blank(text: Column) -> Column:
    return F.length(trim_white(text)) == 0


def strict_long(text: Column) -> Column:
    """The integer written in the text (sign and digits, trimmed), if it fits 64 bits."""
    trimmed = trim_white(text)
    return F.when(trimmed.rlike(INTEGER), trimmed.try_cast("bigint"))


def field_count(text: Column, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields, counting empty ones."""
    return F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit(""))) + 1


def all_decimal_fields(text: Column, dim: int) -> Column:
    """True when every one of the ``dim`` comma-separated fields is a decimal number.

    One regex pass replaces every valid field by ``#``; the text must then read
    ``#,#,...,#`` (an empty or bad field leaves something else in its place),
    and must not have held a ``#`` of its own.
    """
    marked = F.regexp_replace(text, F.lit(_DECIMAL_FIELD), F.lit("#")) == F.lit(",".join(["#"] * dim))
    return marked & ~F.contains(text, F.lit("#"))


def float_vector(text: Column) -> Column:
    """Comma-separated numbers as ``ARRAY<FLOAT>``, each rounded to the nearest float.

    A ``try_cast``, since the conversion may be computed ahead of the checks
    that guard it; validity is always decided by :func:`all_decimal_fields`.
    """
    return F.split(text, ",").try_cast("array<float>")


def has_infinity(vector: Column) -> Column:
    """True when some element overflowed the float range."""
    return F.array_contains(vector, F.lit(float("inf")).cast("float")) | F.array_contains(
        vector, F.lit(float("-inf")).cast("float")
    )
