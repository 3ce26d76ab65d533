"""Steps that filter or repeat documents leave all other columns as they are, whatever their names."""

import pytest

from sedimento.llm.mixing import mixed_rows
from sedimento.llm.near_duplicates import keep_one_of_each
from sedimento.llm.near_lines import keep_first_lines
from sedimento.llm.quality_rules import keep_good

EXTRA = ["_source", "_lang", "_key", "_lines", "_row_key", "_counts", "mix_pass", "n_removed_lines", "kept", "a.b", "c0"]


@pytest.mark.parametrize("step", [keep_good, keep_first_lines, keep_one_of_each, mixed_rows])
def test_other_columns_stay(spark, step):
    text = "\n".join(" ".join(f"w{i * 7 + k}" for k in range(9)) for i in range(12))
    rows = [(i, f"{text} {i}" * (i % 2), "en", f"s{i % 3}", *[f"{c} {i}" for c in EXTRA]) for i in range(30)]
    names = ["doc_id", "text", "lang", "source", *EXTRA]
    docs = spark.createDataFrame(rows, names)
    found = step(docs)
    assert found.columns == names
    got = [tuple(r)[4:] for r in found.collect()]
    assert got and set(got) <= {r[4:] for r in rows}
