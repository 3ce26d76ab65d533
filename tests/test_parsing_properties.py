"""Spark's cell parsing agrees with a direct Python statement of the same rules on random text."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sedimento.functions import clean_code, to_bigint, to_double, utrim
from sedimento.functions.text import WHITESPACE

PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ALPHABET = "0123456789.eE+-,x " + "\t 　"
CELLS = st.lists(st.text(alphabet=ALPHABET, max_size=12) | st.none(), min_size=1, max_size=60)


def py_bigint(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    if not PATTERN.fullmatch(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if abs(d.adjusted()) > 30 or d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


def py_double(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    return float(t) if PATTERN.fullmatch(t) else None


def py_code(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    return re.sub(r"^([0-9]+)\.0+$", r"\1", t)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=CELLS)
def test_parsers_match_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "x string")
    got = df.select(to_bigint("x"), to_double("x"), clean_code("x"), utrim("x")).collect()
    for cell, (b, d, code, trimmed) in zip(cells, got):
        assert b == py_bigint(cell), cell
        want = py_double(cell)
        assert (d is None and want is None) or d == want, cell
        assert code == py_code(cell), cell
        assert trimmed == (None if cell is None else cell.strip(WHITESPACE)), cell
