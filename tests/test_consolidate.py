"""Stacking per-file frames whose names and types differ."""

import pytest

from sedimento.operators.consolidate import NameConflictError, trim_column_names, union_by_name


def test_union_reconciles_types_and_keeps_file_order(spark):
    a = spark.createDataFrame([(2023, 3)], "`ANO ` bigint, EXTRA bigint")
    b = spark.createDataFrame([("2024", "-", "x")], "ANO string, EXTRA string, `a.b` string")
    df = union_by_name([a, b])
    assert df.columns == ["ANO", "EXTRA", "_file_ord", "a.b"]
    assert dict(df.dtypes)["ANO"] == "string" and dict(df.dtypes)["EXTRA"] == "string"
    assert sorted(tuple(r) for r in df.collect()) == [("2023", "3", 0, None), ("2024", "-", 1, "x")]


def test_names_differing_only_by_case_are_refused(spark):
    with pytest.raises(NameConflictError):
        trim_column_names(spark.createDataFrame([(1, 2)], "ano bigint, `ANO ` bigint"))
