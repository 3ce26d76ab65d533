"""Keep-first deduplication and its audits agree with a brute-force Python version on random rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sedimento.operators import dedup, quality

KEYS = ["ANO", "CO_MUNICIPIO", "NO_TP_REDE"]
ORDER = ["workbook", "row_num"]
SCHEMA = "workbook string, row_num bigint, ANO bigint, CO_MUNICIPIO string, NO_TP_REDE string"

ROW = st.tuples(
    st.sampled_from(["a.xlsx", "b.xlsx", "c.xlsx"]),
    st.integers(min_value=3, max_value=9),
    st.sampled_from([2023, 2024, None]),
    st.sampled_from(["1", "2", None]),
    st.sampled_from(["M", "E", None]),
)


def brute_force(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    first, kept, discarded = {}, [], []
    for r in ordered:
        key = r[2:]
        if key not in first:
            first[key] = r
            kept.append(key + r[:2])
        else:
            w = first[key]
            discarded.append(r[:2] + key + w[:2])
    return kept, discarded


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=40).flatmap(lambda rs: st.just(rs + rs[: len(rs) // 3])))
def test_dedup_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    kept, discarded = brute_force(rows)
    got_kept = [tuple(r) for r in dedup.first_per_key(df, KEYS, ORDER).collect()]
    assert Counter(got_kept) == Counter(kept)
    got_discarded = [tuple(r) for r in dedup.discarded_rows(df, KEYS, ORDER).collect()]
    assert Counter(got_discarded) == Counter(discarded)
    counts = quality.key_counts(df, KEYS).first()
    assert counts["rows"] == len(rows) and counts["distinct_keys"] == len(kept)
    assert counts["null_cells"] == sum(v is None for r in rows for v in r[2:])
