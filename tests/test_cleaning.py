"""Parsing and trimming rules on hand-made cells, including odd ones."""

from pyspark.sql import functions as F

from sedimento.functions import clean_code, to_bigint, to_double, utrim


def one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_integer_parsing(spark):
    cells = ["2023", " 2023 ", "2023.0", "2.023e3", "1e3", "9007199254740993", "2023.5", "n/d", "xx", "", None,
             " 2023\t", "+7", "-0", "1e19", "2023."]
    want = [2023, 2023, 2023, 2023, 1000, 9007199254740993, None, None, None, None, None, 2023, 7, 0, None, 2023]
    assert one(spark, cells, to_bigint) == want


def test_double_parsing(spark):
    cells = [".5", "104.2", "85,3", ">80", "-", "*", "N/A", "NaN", "inf", "Infinity", "1_0", "", "1d", "0x1p3",
             " 12.5 ", "1e2", None]
    want = [0.5, 104.2, None, None, None, None, None, None, None, None, None, None, None, None, 12.5, 100.0, None]
    assert one(spark, cells, to_double) == want


def test_trim_removes_unicode_whitespace_only_at_the_ends(spark):
    cells = ["\tMunicipal\n", " Estadual ", " a b ", "", None, "　x "]
    assert one(spark, cells, utrim) == ["Municipal", "Estadual", "a b", "", None, "x"]


def test_code_drops_float_ending_of_digit_codes_only(spark):
    cells = ["139990000014.0", " 1100015.00 ", "1100015", "11.5", "abc.0", "12.0.0", None, ""]
    assert one(spark, cells, clean_code) == ["139990000014", "1100015", "1100015", "11.5", "abc.0", "12.0.0", None, ""]


def test_integers_reject_any_fraction(spark):
    from sedimento.functions.numeric import to_bigint

    cells = {
        "1e-19": None, "2023.0000000000000000001": None, "9007199254740993": 9007199254740993, "2.023e3": 2023,
        "2023.0": 2023, "20230e-1": 2023, "0e-99": 0, "1e-99999999999": None, "2023.5": None, ".0": 0, "-3.0e0": -3,
    }
    got = spark.createDataFrame([(c,) for c in cells], "c string").select("c", to_bigint("c").alias("n")).collect()
    assert {r.c: r.n for r in got} == cells
