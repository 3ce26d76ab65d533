"""Keep-first deduplication and the DQ rules: properties and hand-checked cases."""

import datetime as dt

from pyspark.sql import functions as F

from sedimento.operators import dedup, quality

KEYS = ["ANO", "CO_MUNICIPIO", "NO_TP_REDE"]
ORDER = ["workbook", "row_num"]
SCHEMA = "workbook string, row_num bigint, ANO bigint, CO_MUNICIPIO string, NO_TP_REDE string"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_first_row_wins_and_nulls_group_together(spark):
    df = rows(spark, [
        ("b.xlsx", 3, 2023, "1", "M"), ("a.xlsx", 9, 2023, "1", "M"), ("a.xlsx", 4, 2023, "1", "M"),
        ("a.xlsx", 5, None, None, None), ("b.xlsx", 3, None, None, None), ("c.xlsx", 1, None, "1", "M"),
    ])
    got = sorted((tuple(r) for r in dedup.first_per_key(df, KEYS, ORDER).collect()), key=str)
    want = [(2023, "1", "M", "a.xlsx", 4), (None, None, None, "a.xlsx", 5), (None, "1", "M", "c.xlsx", 1)]
    assert got == sorted(want, key=str)


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, sf01):
    from sedimento.jobs.results import keyed_rows

    keyed = keyed_rows(spark, sf01)
    once = dedup.first_per_key(keyed, KEYS, ORDER)
    twice = dedup.first_per_key(once, KEYS, ORDER)
    shuffled = dedup.first_per_key(keyed.repartition(13, "row_num"), KEYS, ORDER)
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert a == sorted(map(tuple, shuffled.collect()), key=str)
    n_in = keyed.count()
    n_dup = quality.duplicate_key_count(keyed, KEYS).first()["duplicates"]
    assert n_in == len(a) + n_dup


def test_hot_key_holding_a_third_of_rows(spark):
    hot = [("w%02d.xlsx" % (i % 40), i, 2024, "999", "Municipal") for i in range(3000)]
    cold = [("w%02d.xlsx" % (i % 40), 10_000 + i, 2024, str(100_000 + i), "Municipal") for i in range(6000)]
    df = rows(spark, hot + cold).repartition(16)
    first = dedup.first_per_key(df, KEYS, ORDER).where(F.col("CO_MUNICIPIO") == "999").collect()
    assert [(r["workbook"], r["row_num"]) for r in first] == [("w00.xlsx", 0)]
    discarded = dedup.discarded_rows(df, KEYS, ORDER)
    assert discarded.count() == 2999
    assert discarded.where("kept_row_num != 0").count() == 0


def test_identical_copies_keep_one_and_list_the_rest(spark):
    df = rows(spark, [("a.xlsx", 3, 2023, "1", "M")] * 3 + [("b.xlsx", 1, 2023, "1", "M")])
    got = sorted(tuple(r) for r in dedup.discarded_rows(df, KEYS, ORDER).collect())
    assert got == [("a.xlsx", 3, 2023, "1", "M", "a.xlsx", 3)] * 2 + [("b.xlsx", 1, 2023, "1", "M", "a.xlsx", 3)]
    groups = dedup.duplicate_key_groups(df, KEYS, ORDER).collect()
    assert [(g["rows"], g["workbooks"], g["winner_workbook"], g["winner_row_num"]) for g in groups] == [
        (4, 2, "a.xlsx", 3)
    ]


def test_dq_on_empty_input_passes_with_zero_counts(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    report = quality.dq_report(rows(spark, []), KEYS, "t", at).collect()
    assert [(r["rule"], r["status"], r["records_checked"], r["failures"]) for r in report] == [
        ("completude_chaves", "PASS", 0, 0),
        ("unicidade_chave", "PASS", 0, 0),
    ]
    nulls = quality.key_null_count(rows(spark, []), KEYS).first()
    assert tuple(nulls) == (0, 0, 0, 0)


def test_three_equal_keys_fail_uniqueness_by_two(spark):
    df = rows(spark, [("a", 1, 2023, "1", "M"), ("a", 2, 2023, "1", "M"), ("b", 1, 2023, "1", "M")])
    report = {r["rule"]: r for r in quality.dq_report(df, KEYS, "t", None).collect()}
    assert report["unicidade_chave"]["failures"] == 2
    assert report["unicidade_chave"]["records_checked"] == 1
    assert report["completude_chaves"]["status"] == "PASS"


# A small set of invented workbook rows: three yearly files, a duplicate after trimming,
# junk numbers, a null text key, a decimal comma and two footnote rows.
GOLDEN = [
    ("r_2023.xlsx", 3, "2023", "11", "1100015", "Municipal", "64.5", "80", "3", None),
    ("r_2023.xlsx", 4, "2023", "11", "1100015", " Municipal ", "70", "80", "4", None),
    ("r_2023.xlsx", 5, "2023", "11", "1100023", "Municipal", "-", ">80", "-", None),
    ("r_2024.xlsx", 3, "2024", "11", "1100015", "Municipal", "67.25", None, None, "91.5"),
    ("r_2024.xlsx", 4, "2023", "11", "1100023", "Municipal", "55", None, None, "88"),
    ("r_2024.xlsx", 5, "2024", "xx", "1200013", None, "85,3", None, None, None),
    ("r_2025.xlsx", 3, "2025", "12", "1200013.0", "Municipal", "71", None, None, "93"),
    ("r_2025.xlsx", 4, "Fonte: nota", None, None, None, None, None, None, None),
    ("r_2025.xlsx", 5, "Obs.", None, None, None, None, None, None, None),
]
GOLDEN_SCHEMA = (
    "workbook string, row_num bigint, ANO string, CO_UF string, CO_MUNICIPIO string, NO_TP_REDE string, "
    "PC_ALUNO_ALFABETIZADO string, META_FINAL_2030 string, EXTRA string, PC_AVALIADOS_LP string"
)
GOLDEN_HEADERS = {
    "r_2023.xlsx": ["ANO", "CO_UF", "CO_MUNICIPIO", "NO_TP_REDE", "PC_ALUNO_ALFABETIZADO", "META_FINAL_2030", "EXTRA "],
    "r_2024.xlsx": ["ANO", "CO_UF", "CO_MUNICIPIO", "NO_TP_REDE", "PC_ALUNO_ALFABETIZADO", "PC_AVALIADOS_LP"],
    "r_2025.xlsx": [" ANO", "CO_UF", "CO_MUNICIPIO", "NO_TP_REDE", "PC_ALUNO_ALFABETIZADO", "PC_AVALIADOS_LP"],
}


def golden(spark):
    df = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)
    heads = spark.createDataFrame(
        [(w, i + 1, h) for w, hs in GOLDEN_HEADERS.items() for i, h in enumerate(hs)],
        "workbook string, col_num bigint, header string",
    )
    return df, heads
