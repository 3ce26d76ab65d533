"""Jobs that sort whole rows after a shuffle: their tasks follow the size of the table."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sedimento.jobs import publishing, reports, results
from sedimento.plans import catalog
from sedimento.session import shuffle_tasks_for
from sedimento.sources.tables import read_rows
from sedimento.spec import LITERACY

SETTING = "spark.sql.shuffle.partitions"
FILES = 96  # Spark counts every file as 4 MB at least, so that these take 24 tasks or more


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    cells = {"ANO": "2024", "CO_UF": "11", "NO_TP_REDE": "M", "QT_ALUNOS_AVALIADOS": "10", **dict.fromkeys(LITERACY.measures, "50")}
    names = ["CO_MUNICIPIO", *cells]
    for table in ("result_rows", "sheet_headers", "states", "dq_history"):
        os.makedirs(f"{root}/{table}.parquet")
    pq.write_table(pa.table({"workbook": ["w"] * len(names), "col_num": list(range(1, len(names) + 1)), "header": names}), f"{root}/sheet_headers.parquet/0.parquet")
    pq.write_table(pa.table({"id": [11], "regiao": [{"id": 1}]}), f"{root}/states.parquet/0.parquet")
    history = pa.schema([("table_name", pa.string()), ("rule", pa.string()), ("status", pa.string()), ("records_checked", pa.int64()), ("failures", pa.int64()), ("run_at", pa.timestamp("us", "UTC"))])
    pq.write_table(history.empty_table(), f"{root}/dq_history.parquet/0.parquet")
    for i in range(FILES):  # two rows of each municipality
        row = {"workbook": ["w"], "row_num": [i + 3], "CO_MUNICIPIO": [str(i // 2)], **{c: [v] for c, v in cells.items()}}
        pq.write_table(pa.table(row), f"{root}/result_rows.parquet/{i:03d}.parquet")
    return root


@pytest.fixture()
def written(monkeypatch):
    """The shuffle setting of each write, in order."""
    seen = []
    for name in ("write_version", "write_snapshot"):
        def write(df, *args, _write=getattr(catalog, name), **kwargs):
            seen.append(int(df.sparkSession.conf.get(SETTING)))
            return _write(df, *args, **kwargs)

        monkeypatch.setattr(catalog, name, write)
    return seen


def test_shuffles_have_as_many_tasks_as_read_the_rows(spark, tables):
    before, rows = spark.conf.get(SETTING), read_rows(spark, tables, "result_rows")
    with shuffle_tasks_for(rows):
        assert int(spark.conf.get(SETTING)) == rows.rdd.getNumPartitions() >= 24
    assert spark.conf.get(SETTING) == before
    with shuffle_tasks_for(rows.limit(1)):
        assert spark.conf.get(SETTING) == before


def test_snapshot(spark, tables, written):
    found = publishing.publish_silver_snapshot(spark, tables)
    assert {tuple(r) for r in found.collect()} == {("indicador_municipio", FILES // 2), ("dq_results", 2)}
    assert written[0] >= 24


def test_preview(spark, tables, written):
    found = results.silver_preview(spark, tables).collect()
    assert [r.CO_MUNICIPIO for r in found] == sorted(str(i) for i in range(FILES // 2))[:20]
    assert written == [written[0]] and written[0] >= 24


def test_literacy_by_region(spark, tables, written):
    found = reports.literacy_by_region(spark, tables).collect()
    assert {(r.level, r.area_id, r.rows, r.pupils, r.literate_pct) for r in found} == {(*a, FILES // 2, 5.0 * FILES, 50.0) for a in (("uf", 11), ("regiao", 1), ("pais", 0))}
    assert written == [written[0]] and written[0] >= 24


def test_target_attainment(spark, tables, written):
    found = reports.target_attainment(spark, tables).collect()
    assert len(found) == FILES // 2 and {(r.ANO, r.result, r.target, r.met) for r in found} == {(2024, 50.0, 50.0, True)}
    assert written == [written[0]] and written[0] >= 24


def test_measure_completeness(spark, tables, written):
    found = results.measure_completeness(spark, tables).collect()
    assert {tuple(r) for r in found} == {(m, FILES // 2, 0) for m in LITERACY.measures}
    assert written == [written[0]] and written[0] >= 24


def test_history_append(spark, tables, written):
    found = publishing.dq_history_append(spark, tables).collect()
    assert {(r.rule, r.records_checked, r.failures) for r in found} == {("completude_chaves", FILES // 2, 0), ("unicidade_chave", FILES // 2, FILES // 2)}
    assert written == [written[0]] and written[0] >= 24


def test_discarded_duplicates(spark, tables, written):
    found = publishing.discarded_duplicates(spark, tables).collect()
    assert sorted((r.row_num, r.kept_row_num) for r in found) == [(i + 4, i + 3) for i in range(0, FILES, 2)]
    assert written == [written[0]] and written[0] >= 24


def test_dq_report(spark, tables, written):
    found = publishing.silver_dq_report(spark, tables).collect()
    assert {(r.rule, r.status) for r in found} == {("completude_chaves", "PASS"), ("unicidade_chave", "FAIL")}
    assert written == [written[0]] and written[0] >= 24
