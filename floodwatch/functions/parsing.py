"""Strict text-to-value parsing as Spark column expressions.

Every rule here is a built-in expression, so parsing stays inside whole-stage code
generation. ANSI mode is assumed: nothing below can raise on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain ASCII digits, no sign.
DIGITS_PATTERN = r"^[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Epoch-millisecond range that maps to a timestamp between years 1 and 9999.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def split_fields(value: Column, sep: str) -> Column:
    """Delete every double quote, drop trailing empty fields, split on ``sep``.

    Spark's ``split`` keeps trailing empty strings, so trailing separators are removed
    first; an empty line becomes a single empty field.
    """
    unquoted = F.regexp_replace(value, '"', "")
    trimmed = F.regexp_replace(unquoted, rf"[{sep}]+\z", "")
    return F.split(trimmed, f"[{sep}]", -1)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (zero-based) of a split line, null when the line is shorter."""
    return F.get(fields, pos)


def strict_long(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    """``text`` as a 64-bit integer when it is sign-and-digits and fits; else null."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def finite_double(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number; else null."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def keep_rows(condition: Column, columns: list[Column]) -> Column:
    """A generator emitting ``columns`` as one row when ``condition`` holds, else none.

    Dropping rows with a generator instead of a filter keeps each parsed field computed
    once in the projection below: Catalyst pushes a filter through projections by
    inlining every expression it references, which for a wide parser repeats each field
    parse many times in one generated method. ``inline`` of a null array emits nothing.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Decimal epoch seconds to a timestamp, truncated to milliseconds.

    Milliseconds are ``seconds * 1000`` in double precision, truncated toward zero;
    values outside the timestamp range give null.
    """
    millis = F.when(
        (seconds * F.lit(1000.0) >= F.lit(float(_MIN_MILLIS)))
        & (seconds * F.lit(1000.0) <= F.lit(float(_MAX_MILLIS))),
        (seconds * F.lit(1000.0)).cast("bigint"),
    )
    return F.timestamp_millis(millis)
