"""Text cleaning expressions.

Spark's ``trim`` removes only the ASCII space.  Published spreadsheets carry
tabs, line breaks and no-break spaces around values, so trimming here removes
every character that Python's ``str.isspace`` accepts (29 code points), using
``btrim`` with an explicit character set so that it stays a JVM expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode whitespace character, by the rule of Python's str.isspace();
# the highest one is U+3000 (ideographic space).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# A whole-number code written with a trailing ".0" (a spreadsheet float), e.g. "1100015.0".
_FLOAT_CODE = r"^([0-9]+)\.0+$"

# Marks in texts packed into one: a null sorts before the end of a text, and both before any text.
_NULL, _END = "\x00", "\x01"
# How a text's own control characters are written there, in their order.
_ESCAPES = {"\x02": "\x02\x05", "\x01": "\x02\x04", "\x00": "\x02\x03"}



def utrim(col: Column | str) -> Column:
    """Strip outer Unicode whitespace; null stays null, empty text stays empty."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_code(col: Column | str) -> Column:
    """Trim a numeric code and drop a float ending such as ``.0`` from an all-digit code."""
    return F.regexp_replace(utrim(col), _FLOAT_CODE, "$1")


def packed_texts(columns: Sequence[str]) -> Column:
    """The texts of all ``columns`` in one text, which sorts as the columns do, left to right, null first."""
    texts = F.array(*columns, F.lit(""))  # the empty one ends the last text
    plain = F.array_join(texts, "")
    special = reduce(Column.__or__, [plain.contains(raw) for raw in _ESCAPES])

    def escaped(text: Column) -> Column:
        return reduce(lambda t, pair: F.replace(t, *map(F.lit, pair)), _ESCAPES.items(), text)

    return F.when(special, F.array_join(F.transform(texts, escaped), _END, _NULL)).otherwise(F.array_join(texts, _END, _NULL))


def unpacked_texts(packed: str) -> Column:
    """The array of the texts in a column of ``packed_texts``, with an empty one at its end."""
    texts = F.split(packed, _END)

    def raw(text: Column) -> Column:
        return reduce(lambda t, pair: F.replace(t, *map(F.lit, reversed(pair))), reversed(_ESCAPES.items()), F.nullif(text, F.lit(_NULL)))

    return F.when(F.col(packed).contains("\x02"), F.transform(texts, raw)).otherwise(F.transform(texts, lambda t: F.nullif(t, F.lit(_NULL))))
