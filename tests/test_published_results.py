"""Queries whose results carry run timestamps or estimates, checked against DuckDB with those set aside."""

import pytest
from pyspark.sql import functions as F

from sedimento.jobs import publishing, results
from sedimento.jobs.sqlparts import MEASURES, KEYED, as_bigint, as_double, code, trim
from tests.oracle import compare, duckdb_over

TEXT = ["SG_UF", "NO_MUNICIPIO", "QT_MATRICULAS", "NU_PROFICIENCIA_MEDIA", "QT_ALUNOS_AVALIADOS", "TX_OBSERVACAO"]
# Published columns in table order, as DuckDB expressions over result_rows.
COLUMNS = [
    ("ANO", as_bigint("ANO")), ("CO_UF", as_bigint("CO_UF")), ("SG_UF", "SG_UF"),
    ("CO_MUNICIPIO", code("CO_MUNICIPIO")), ("NO_MUNICIPIO", "NO_MUNICIPIO"), ("NO_TP_REDE", trim("NO_TP_REDE")),
    ("QT_MATRICULAS", "QT_MATRICULAS"), ("NU_PROFICIENCIA_MEDIA", "NU_PROFICIENCIA_MEDIA"),
    *[(m, as_double(m)) for m in MEASURES[:-1]], ("PC_AVALIADOS_LP", as_double("PC_AVALIADOS_LP")),
    ("QT_ALUNOS_AVALIADOS", "QT_ALUNOS_AVALIADOS"), ("TX_OBSERVACAO", "TX_OBSERVACAO"),
]
PAYLOAD = [c for c, _ in COLUMNS if c not in ("ANO", "CO_MUNICIPIO", "NO_TP_REDE")]
SILVER_ROWS_SQL = (
    "WITH c AS (SELECT workbook, row_num, " + ", ".join(f"{e} AS {c}" for c, e in COLUMNS) + " FROM result_rows), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY ANO, CO_MUNICIPIO, NO_TP_REDE ORDER BY workbook, row_num, "
    + ", ".join(f"{c} NULLS FIRST" for c in PAYLOAD) + ") AS rk FROM c) "
    "SELECT " + ", ".join(c for c, _ in COLUMNS) + ", workbook AS _source_file, "
    "'bronze/resultados_municipios' AS source, '1.0' AS version FROM r WHERE rk = 1"
)
DQ_SQL = (
    f"WITH {KEYED}, c AS (SELECT count(*) AS n, "
    "(SELECT count(*) FROM (SELECT DISTINCT ANO, CO_MUNICIPIO, NO_TP_REDE FROM keyed)) AS d, "
    "CAST(sum((ANO IS NULL)::INT + (CO_MUNICIPIO IS NULL)::INT + (NO_TP_REDE IS NULL)::INT) AS BIGINT) AS nulls "
    "FROM keyed) "
    "SELECT 'silver.indicador_municipio' AS table_name, 'completude_chaves' AS rule, "
    "CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END AS status, d AS records_checked, nulls AS failures FROM c "
    "UNION ALL SELECT 'silver.indicador_municipio', 'unicidade_chave', CASE WHEN n = d THEN 'PASS' ELSE 'FAIL' END, "
    "d, n - d FROM c"
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return d, duckdb_over(d)


def test_dq_report_and_history_append(spark, tables):
    d, con = tables
    report = publishing.silver_dq_report(spark, d)
    assert report.select("run_at").distinct().count() == 1
    ok, msg = compare(report.drop("run_at"), con, DQ_SQL)
    assert ok, msg
    after = publishing.dq_history_append(spark, d)
    history = spark.read.parquet(f"{d}/dq_history.parquet")
    latest = history.agg(F.max("run_at")).first()[0]
    new = after.where(F.col("run_at") > F.lit(latest))
    assert after.count() == history.count() + 2 and new.count() == 2
    ok, msg = compare(after.where(F.col("run_at") <= F.lit(latest)), con, "SELECT * FROM dq_history")
    assert ok, msg
    ok, msg = compare(new.drop("run_at"), con, DQ_SQL)
    assert ok, msg


def test_estimates_within_five_percent(spark, tables):
    d, con = tables
    est = results.approx_distinct_keys(spark, d).first()
    exact = con.execute(f"WITH {KEYED} SELECT count(*) FROM (SELECT DISTINCT ANO, CO_MUNICIPIO, NO_TP_REDE FROM keyed)").fetchone()[0]
    assert abs(est["keys_est"] - exact) <= 0.05 * exact
    assert est["rows"] == con.execute("SELECT count(*) FROM result_rows").fetchone()[0]
    per_year = {r["ANO"]: r["municipalities_est"] for r in results.approx_municipalities_per_year(spark, d).collect()}
    want = dict(con.execute(
        f"WITH {KEYED} SELECT ANO, count(DISTINCT CO_MUNICIPIO) FROM keyed WHERE ANO IS NOT NULL GROUP BY ANO"
    ).fetchall())
    assert set(per_year) == set(want)
    assert all(abs(per_year[y] - want[y]) <= 0.05 * want[y] for y in want)
