"""Strict number parsing of text cells.

A cell is a number only when its trimmed text is a plain decimal literal:
optional sign, digits with an optional point (or a leading point), and an
optional exponent.  Locale forms (``85,3``), comparison marks (``>80``),
placeholders (``-``, ``*``), and the special words Spark's own cast accepts
(``NaN``, ``Infinity``, ``1d``) are not numbers.  Integers are parsed through
``decimal(38,18)`` so that ``2023.0`` and ``2.023e3`` give 2023 and 64-bit
values stay exact; plain integer text takes a direct cast first.

The ``parse_*`` forms expect text that is already trimmed: callers trim each
column once in a projection of its own and parse the result, so that the
trim is not repeated for every use of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sedimento.functions.text import utrim

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number_text(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal literal; null for null input."""
    return utrim(col).rlike(NUMBER_PATTERN)


def parse_double(trimmed: Column | str) -> Column:
    """Trimmed text as double when it is a plain decimal literal, else null."""
    t = _c(trimmed)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def _is_whole(number: Column) -> Column:
    """Whether a decimal literal has no fraction once its exponent is applied.

    Decided on its digits: a cast to decimal would round places beyond the scale.
    """
    digits = F.regexp_replace(F.regexp_replace(number, "[eE].*$", ""), "[^0-9]", "")
    significant = F.regexp_replace(digits, "0+$", "")
    places = F.char_length(F.regexp_extract(number, r"\.([0-9]*)", 1)) - (F.char_length(digits) - F.char_length(significant))
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1)
    return (significant == "") | (places <= F.when(exponent == "", 0).otherwise(exponent.try_cast("int")))


def parse_bigint(trimmed: Column | str) -> Column:
    """Trimmed text as bigint when it is a whole number that fits in 64 bits, else null."""
    t = _c(trimmed)
    via_decimal = F.when(_is_whole(t), t.try_cast("decimal(38,18)").try_cast("bigint"))
    return F.when(t.rlike(NUMBER_PATTERN), F.coalesce(t.try_cast("bigint"), via_decimal))


def to_double(col: Column | str) -> Column:
    """Raw cell text as double after trimming (see :func:`parse_double`)."""
    return parse_double(utrim(col))


def to_bigint(col: Column | str) -> Column:
    """Raw cell text as bigint after trimming (see :func:`parse_bigint`)."""
    return parse_bigint(utrim(col))
