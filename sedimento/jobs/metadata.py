"""Jobs over workbook headers, the state and municipality dimensions, landed file names and the DQ history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sedimento.jobs.sqlparts import MEASURES, trim
from sedimento.operators import clean, history
from sedimento.operators import headers as hdr
from sedimento.plans.silver import AUDIT_COLUMNS
from sedimento.sources import dimensions
from sedimento.sources.tables import read_table
from sedimento.spec import LITERACY

SPEC = LITERACY


def sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_headers")


def trimmed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hdr.trimmed_headers(sheet_headers(spark, tables_dir))


def union_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hdr.union_schema(sheet_headers(spark, tables_dir))


def header_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hdr.header_case_conflicts(sheet_headers(spark, tables_dir))


def silver_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = [(c, "timestamp" if c == "ingested_at" else "string") for c in AUDIT_COLUMNS]
    return hdr.resolved_schema(sheet_headers(spark, tables_dir), SPEC.integer_columns, SPEC.measures, audit)


def tag_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_table(spark, tables_dir, "landed_files").select("path")
    return clean.tag_source_file(landed, "path", "file_name")


def states_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.states_flat(read_table(spark, tables_dir, "states"))


def municipalities_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.municipalities_flat(
        read_table(spark, tables_dir, "municipalities"), read_table(spark, tables_dir, "states")
    )


def dq_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dq_history")


def dq_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_status(dq_history(spark, tables_dir))


def dq_rule_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rule_trend(dq_history(spark, tables_dir))


# SQL stating what each job returns (DuckDB, with the input tables as views); tests compare the job with it.
_NAMED = f"named AS (SELECT workbook, col_num, {trim('header')} AS name FROM sheet_headers WHERE coalesce({trim('header')}, '') <> '')"

TRIMMED_HEADERS_SQL = (
    f"WITH c AS (SELECT workbook, col_num, min(header) AS header FROM sheet_headers GROUP BY workbook, col_num), "
    f"b AS (SELECT workbook, col_num, CASE WHEN coalesce({trim('header')}, '') = '' "
    "THEN 'Unnamed: ' || CAST(col_num - 1 AS VARCHAR) ELSE " + trim("header") + " END AS base FROM c), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY workbook, base ORDER BY col_num) - 1 AS seq FROM b) "
    "SELECT workbook, col_num, CASE WHEN seq = 0 THEN base ELSE base || '.' || CAST(seq AS VARCHAR) END AS name FROM r"
)
UNION_SCHEMA_SQL = (
    f"WITH {_NAMED}, f AS (SELECT name, min((workbook, col_num)) AS first, count(DISTINCT workbook) AS workbooks "
    "FROM named GROUP BY name) SELECT name, row_number() OVER (ORDER BY first) AS position, workbooks FROM f"
)
HEADER_CASE_CONFLICTS_SQL = (
    f"WITH {_NAMED}, n AS (SELECT name, lower(name) AS folded, count(DISTINCT workbook) AS workbooks "
    "FROM named GROUP BY name) SELECT name, folded, workbooks FROM n WHERE folded IN "
    "(SELECT folded FROM n GROUP BY folded HAVING count(*) > 1)"
)
_AUDIT = "('_source_file', 'string'), ('ingested_at', 'timestamp'), ('source', 'string'), ('version', 'string')"
_MEASURE_LIST = ", ".join(f"'{m}'" for m in MEASURES)
SILVER_SCHEMA_SQL = (
    f"WITH {_NAMED}, a(column_name, type) AS (VALUES {_AUDIT}) "
    "SELECT DISTINCT name AS column_name, CASE WHEN name IN ('ANO', 'CO_UF') THEN 'bigint' "
    f"WHEN name IN ({_MEASURE_LIST}) THEN 'double' ELSE 'string' END AS type FROM named "
    "WHERE name NOT IN (SELECT column_name FROM a) UNION ALL SELECT * FROM a"
)
TAG_SOURCE_FILE_SQL = "SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landed_files"
STATES_FLAT_SQL = (
    "SELECT id, sigla, nome, regiao.id AS regiao_id, regiao.sigla AS regiao_sigla, regiao.nome AS regiao_nome "
    "FROM states"
)
MUNICIPALITIES_FLAT_SQL = (
    "SELECT m.id, m.nome, m.uf_id, m.regiao_imediata.id AS regiao_imediata_id, "
    "m.regiao_imediata.nome AS regiao_imediata_nome, s.sigla AS uf_sigla, s.nome AS uf_nome, "
    "s.regiao.nome AS regiao_nome FROM municipalities m LEFT JOIN states s ON m.uf_id = s.id"
)
_DISTINCT_HISTORY = "h AS (SELECT DISTINCT table_name, rule, status, records_checked, failures, run_at FROM dq_history)"
DQ_LATEST_STATUS_SQL = (
    f"WITH {_DISTINCT_HISTORY}, r AS (SELECT *, row_number() OVER (PARTITION BY table_name, rule "
    "ORDER BY run_at DESC, failures DESC, status DESC, records_checked DESC) AS rk, "
    "count(DISTINCT run_at) OVER (PARTITION BY table_name, rule) AS runs FROM h) "
    "SELECT table_name, rule, status, records_checked, failures, run_at, runs FROM r WHERE rk = 1"
)
DQ_RULE_TREND_SQL = (
    f"WITH {_DISTINCT_HISTORY} SELECT table_name, rule, count(DISTINCT run_at) AS runs, "
    "count(DISTINCT run_at) FILTER (WHERE status = 'FAIL') AS failed_runs, "
    "min(run_at) FILTER (WHERE status = 'FAIL') AS first_fail, max(run_at) FILTER (WHERE status = 'FAIL') AS last_fail, "
    "max(failures) AS max_failures FROM h GROUP BY table_name, rule"
)
DQ_HISTORY_CLEAN_SQL = (
    "SELECT DISTINCT table_name, rule, status, records_checked, failures, run_at FROM dq_history"
)
